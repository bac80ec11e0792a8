-- Rows, distinct rows and repeated rows of every source table.
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(rows - distinct_rows AS BIGINT) AS repeated_rows
FROM (
SELECT 'stage_ledger' AS table_name, (SELECT count(*) FROM stage_ledger) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM stage_ledger)) AS distinct_rows
UNION ALL SELECT 'm1_snapshot', (SELECT count(*) FROM m1_snapshot), (SELECT count(*) FROM (SELECT DISTINCT * FROM m1_snapshot))
UNION ALL SELECT 'billing_cohorts', (SELECT count(*) FROM billing_cohorts), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_cohorts))
UNION ALL SELECT 'agency_ledger', (SELECT count(*) FROM agency_ledger), (SELECT count(*) FROM (SELECT DISTINCT * FROM agency_ledger))
UNION ALL SELECT 'collector_days', (SELECT count(*) FROM collector_days), (SELECT count(*) FROM (SELECT DISTINCT * FROM collector_days))
UNION ALL SELECT 'case_stock_days', (SELECT count(*) FROM case_stock_days), (SELECT count(*) FROM (SELECT DISTINCT * FROM case_stock_days))
UNION ALL SELECT 'call_productivity', (SELECT count(*) FROM call_productivity), (SELECT count(*) FROM (SELECT DISTINCT * FROM call_productivity))
UNION ALL SELECT 'call_log', (SELECT count(*) FROM call_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM call_log))
UNION ALL SELECT 'dial_tasks', (SELECT count(*) FROM dial_tasks), (SELECT count(*) FROM (SELECT DISTINCT * FROM dial_tasks))
UNION ALL SELECT 'dial_batches', (SELECT count(*) FROM dial_batches), (SELECT count(*) FROM (SELECT DISTINCT * FROM dial_batches))
UNION ALL SELECT 'kept_case_calls', (SELECT count(*) FROM kept_case_calls), (SELECT count(*) FROM (SELECT DISTINCT * FROM kept_case_calls))
UNION ALL SELECT 'holiday_calendar', (SELECT count(*) FROM holiday_calendar), (SELECT count(*) FROM (SELECT DISTINCT * FROM holiday_calendar))
)
