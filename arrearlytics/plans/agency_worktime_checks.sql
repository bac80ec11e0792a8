-- Check findings of the agency mart (months, null amounts) and the work-time marts (null averages, presence).
WITH a AS (SELECT * FROM $agency_daily), t AS (SELECT * FROM $worktime_total),
c AS (SELECT * FROM $worktime_call), w AS (SELECT * FROM $worktime_wa),
f AS (
  SELECT 'agency_daily' AS dataset, 'min_months' AS rule, 'fail' AS severity, greatest(0, 2 - (SELECT count(DISTINCT mth) FROM a)) AS v
  UNION ALL SELECT 'agency_daily', 'null_amounts', 'warn',
         (SELECT count(*) FROM a WHERE repaid_principal IS NULL OR mtd_daily_assign_amt IS NULL)
  UNION ALL SELECT 'worktime_total', 'null_avg', 'fail', (SELECT count(*) FROM t WHERE avg_eff_worktime IS NULL)
  UNION ALL SELECT 'worktime_total', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM t) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'worktime_call', 'null_avg', 'fail', (SELECT count(*) FROM c WHERE avg_eff_worktime IS NULL)
  UNION ALL SELECT 'worktime_call', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM c) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'worktime_wa', 'null_avg', 'fail', (SELECT count(*) FROM w WHERE avg_eff_worktime IS NULL)
  UNION ALL SELECT 'worktime_wa', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM w) = 0 THEN 1 ELSE 0 END)
SELECT dataset, rule, severity, v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM f
