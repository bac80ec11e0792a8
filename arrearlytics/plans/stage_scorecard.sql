-- Recovery, caseload, work time and call effort per S module for the month of the day before and the two before.
WITH grid AS (
  SELECT strftime(date_trunc('month', $T - INTERVAL 1 DAY) - to_months(CAST(k AS INTEGER)), '%Y-%m') AS month, case_type
  FROM range(3) AS months(k), (VALUES ('S1'), ('S2'), ('S3')) AS modules(case_type)
), money AS (
  SELECT p_month AS month, case_type, coalesce(sum(repaid_principal), 0)::DOUBLE AS repaid,
         (coalesce(sum(assigned_principal), 0) + coalesce(sum(overdue_added_principal), 0))::DOUBLE AS base
  FROM stage_ledger WHERE p_date <= $T GROUP BY 1, 2
), stock AS (
  SELECT substr(dt, 1, 4) || '-' || substr(dt, 5, 2) AS month, substr(case_group_type, 1, 2) AS case_type,
         sum(case_stock_cnt) AS cases,
         count(DISTINCT CASE WHEN iswork = 1 AND collector_name IS NOT NULL THEN dt || '|' || collector_name END) AS staff
  FROM case_stock_days
  WHERE dt <= strftime($T, '%Y%m%d') AND area_type = 'collection_queue' AND is_red_day = '0'
    AND ((collector_type IN ('EM', 'BPO') AND NOT contains(collector_name, '(RB)'))
      OR (collector_type IN ('EM', 'BPO', 'AP') AND contains(collector_name, '(RB)')))
  GROUP BY 1, 2
), minutes AS (
  SELECT strftime(p_date, '%Y-%m') AS month, area_type AS case_type,
         avg((calling_minutes + wa_minutes)::DOUBLE) AS avg_worktime
  FROM collector_days
  WHERE p_date <= $T AND case_stock_cnt > 0 AND calling_minutes + wa_minutes > 60 AND is_red_day = '0'
    AND collector_name IS NOT NULL
    AND NOT (contains(collector_name, 'TL') OR contains(collector_name, 'PreCall') OR contains(collector_name, 'precall'))
  GROUP BY 1, 2
), effort AS (
  SELECT strftime(dt, '%Y-%m') AS month, case_type, sum(call_cnt)::DOUBLE AS calls,
         sum(full_frequency_case_cnt)::DOUBLE AS full_cases, nullif(sum(call_case_cnt), 0)::DOUBLE AS cases
  FROM call_productivity
  WHERE dt <= $T AND is_red_day = '0' AND rank_type IS NOT NULL AND rank_type <> 'other'
    AND collector_type IN ('EM', 'BPO', 'AP') AND is_completed_t0 = 'unsettled'
  GROUP BY 1, 2
)
SELECT month, case_type, CASE WHEN base > 0 THEN 100 * repaid / base ELSE 0 END AS recovery_rate_pct,
       stock.cases::DOUBLE / nullif(staff, 0) AS cases_per_collector, avg_worktime,
       calls / effort.cases AS calls_per_case, full_cases / effort.cases AS full_rate
FROM grid LEFT JOIN money USING (month, case_type) LEFT JOIN stock USING (month, case_type)
LEFT JOIN minutes USING (month, case_type) LEFT JOIN effort USING (month, case_type)
