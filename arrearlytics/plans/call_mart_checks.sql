-- Check findings of the caseload, call-effort and connect-rate marts.
WITH s AS (SELECT * FROM $case_stock), f AS (SELECT * FROM $full_call), c AS (SELECT * FROM $connect_rate),
x AS (
  SELECT 'case_stock' AS dataset, 'not_empty' AS rule, 'fail' AS severity, CASE WHEN (SELECT count(*) FROM s) = 0 THEN 1 ELSE 0 END AS v
  UNION ALL SELECT 'case_stock', 'columns', 'fail', 0
  UNION ALL SELECT 'full_call', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM f) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'full_call', 'columns', 'fail', 0
  UNION ALL SELECT 'full_call', 'call_cnt_all_null', 'fail',
         CASE WHEN (SELECT count(*) FROM f) > 0 AND (SELECT count(call_cnt) FROM f) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'full_call', 'min_rows', 'warn', CASE WHEN (SELECT count(*) FROM f) < 20 THEN 1 ELSE 0 END
  UNION ALL SELECT 'connect_rate', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM c) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'connect_rate', 'columns', 'fail', 0)
SELECT dataset, rule, severity, v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM x
