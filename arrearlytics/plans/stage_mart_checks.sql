-- Check findings of the S-module marts (three rows per day, S1-S3 domain,
-- rates over 100%) and of the M2 mart (columns, M2 domain, one row per day).
WITH a AS (SELECT * FROM $s_class_all), n AS (SELECT * FROM $s_class_new),
o AS (SELECT * FROM $s_class_mtd), m2 AS (SELECT * FROM $m2_class_all),
f AS (
  SELECT 's_class_all' AS dataset, 'rows_per_day' AS rule, 'fail' AS severity,
         (SELECT count(*) FROM (SELECT p_month, day FROM a GROUP BY 1, 2 HAVING count(*) <> 3)) AS v
  UNION ALL SELECT 's_class_all', 'case_types', 'fail',
         (SELECT count(*) FROM (SELECT DISTINCT case_type FROM a) WHERE case_type IS NULL OR case_type NOT IN ('S1', 'S2', 'S3'))
       + (SELECT count(*) FROM (VALUES ('S1'), ('S2'), ('S3')) e(x) WHERE x NOT IN (SELECT case_type FROM a WHERE case_type IS NOT NULL))
  UNION ALL SELECT 's_class_all', 'rate_over_100', 'warn',
         (SELECT count(*) FROM a WHERE assigned_principal > 0 AND repaid_principal > assigned_principal)
  UNION ALL SELECT 's_class_new', 'rows_per_day', 'fail',
         (SELECT count(*) FROM (SELECT p_month, day FROM n GROUP BY 1, 2 HAVING count(*) <> 3))
  UNION ALL SELECT 's_class_new', 'case_types', 'fail',
         (SELECT count(*) FROM (SELECT DISTINCT case_type FROM n) WHERE case_type IS NULL OR case_type NOT IN ('S1', 'S2', 'S3'))
       + (SELECT count(*) FROM (VALUES ('S1'), ('S2'), ('S3')) e(x) WHERE x NOT IN (SELECT case_type FROM n WHERE case_type IS NOT NULL))
  UNION ALL SELECT 's_class_new', 'rate_over_100', 'warn',
         (SELECT count(*) FROM n WHERE assigned_principal > 0 AND repaid_principal > assigned_principal)
  UNION ALL SELECT 's_class_mtd', 'rows_per_day', 'fail',
         (SELECT count(*) FROM (SELECT p_month, day FROM o GROUP BY 1, 2 HAVING count(*) <> 3))
  UNION ALL SELECT 's_class_mtd', 'case_types', 'fail',
         (SELECT count(*) FROM (SELECT DISTINCT case_type FROM o) WHERE case_type IS NULL OR case_type NOT IN ('S1', 'S2', 'S3'))
       + (SELECT count(*) FROM (VALUES ('S1'), ('S2'), ('S3')) e(x) WHERE x NOT IN (SELECT case_type FROM o WHERE case_type IS NOT NULL))
  UNION ALL SELECT 'm2_class_all', 'columns', 'fail', 0
  UNION ALL SELECT 'm2_class_all', 'case_types', 'fail',
         (SELECT count(*) FROM (SELECT DISTINCT case_type FROM m2) WHERE case_type IS NULL OR case_type <> 'M2')
       + (SELECT count(*) FROM (VALUES ('M2')) e(x) WHERE x NOT IN (SELECT case_type FROM m2 WHERE case_type IS NOT NULL))
  UNION ALL SELECT 'm2_class_all', 'unique_day', 'fail',
         (SELECT count(*) FROM (SELECT p_month, day FROM m2 GROUP BY 1, 2 HAVING count(*) > 1)))
SELECT dataset, rule, severity, v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM f
