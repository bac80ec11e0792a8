-- Check findings of the M1 mart (months, segments, rates over 100%, null
-- repayments) and the billing marts (presence, date gaps, rows per date).
WITH m1 AS (SELECT * FROM $m1_assignment_repayment), b AS (SELECT * FROM $m0_billing),
g AS (SELECT * FROM $m0_billing_grouped),
f AS (
  SELECT 'm1_assignment_repayment' AS dataset, 'min_months' AS rule, 'fail' AS severity,
         greatest(0, 3 - (SELECT count(DISTINCT assigned_month) FROM m1)) AS v
  UNION ALL SELECT 'm1_assignment_repayment', 'case_types', 'fail',
         (SELECT count(*) FROM (SELECT DISTINCT case_type FROM m1) WHERE case_type IS NULL OR case_type NOT IN ('new', 'old'))
       + (SELECT count(*) FROM (VALUES ('new'), ('old')) e(x) WHERE x NOT IN (SELECT case_type FROM m1 WHERE case_type IS NOT NULL))
  UNION ALL SELECT 'm1_assignment_repayment', 'rate_over_100', 'fail',
         (SELECT count(*) FROM m1 WHERE assigned_principal > 0 AND repaid_principal > assigned_principal)
  UNION ALL SELECT 'm1_assignment_repayment', 'null_repaid', 'warn',
         (SELECT count(*) FROM m1 WHERE repaid_principal IS NULL OR repaid_case_cnt IS NULL)
  UNION ALL SELECT 'm0_billing', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM b) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'm0_billing', 'date_gaps', 'fail',
         coalesce((SELECT date_diff('day', min(billing_date), max(billing_date)) + 1 - count(DISTINCT billing_date) FROM b), 0)
  UNION ALL SELECT 'm0_billing', 'rows_per_date', 'fail',
         (SELECT count(*) FROM (SELECT billing_date FROM b GROUP BY 1 HAVING count(*) <> 1))
  UNION ALL SELECT 'm0_billing_grouped', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM g) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'm0_billing_grouped', 'date_gaps', 'fail',
         coalesce((SELECT date_diff('day', min(billing_date), max(billing_date)) + 1 - count(DISTINCT billing_date) FROM g), 0)
  UNION ALL SELECT 'm0_billing_grouped', 'rows_per_date', 'fail',
         (SELECT count(*) FROM (SELECT billing_date FROM g GROUP BY 1 HAVING count(*) <> 2)))
SELECT dataset, rule, severity, v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM f
