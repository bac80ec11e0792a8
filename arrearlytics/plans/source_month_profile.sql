-- Rows and first and last date per source table and month of its main date.
WITH d AS (
  SELECT 'stage_ledger' AS table_name, p_date AS d FROM stage_ledger
  UNION ALL SELECT 'm1_snapshot', try_strptime(replace(dt, '-', ''), '%Y%m%d')::DATE FROM m1_snapshot
  UNION ALL SELECT 'billing_cohorts', billing_date FROM billing_cohorts
  UNION ALL SELECT 'agency_ledger', date FROM agency_ledger
  UNION ALL SELECT 'collector_days', p_date FROM collector_days
  UNION ALL SELECT 'case_stock_days', try_strptime(replace(dt, '-', ''), '%Y%m%d')::DATE FROM case_stock_days
  UNION ALL SELECT 'call_productivity', dt FROM call_productivity
  UNION ALL SELECT 'call_log', created_date FROM call_log
  UNION ALL SELECT 'dial_tasks', try_strptime(replace(dt, '-', ''), '%Y%m%d')::DATE FROM dial_tasks
  UNION ALL SELECT 'dial_batches', call_create_date FROM dial_batches
  UNION ALL SELECT 'kept_case_calls', try_strptime(replace(dt, '-', ''), '%Y%m%d')::DATE FROM kept_case_calls
  UNION ALL SELECT 'holiday_calendar', try_strptime(replace(date, '-', ''), '%Y%m%d')::DATE FROM holiday_calendar)
SELECT table_name, strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows, min(d) AS first_date, max(d) AS last_date
FROM d GROUP BY 1, 2
