-- Cumulative recovery per agency and case type for the two latest months,
-- cut at the last day of the latest month and filled to every observed day.
WITH a AS (SELECT * FROM $agency_daily WHERE case_type IS NOT NULL AND collector_ins IS NOT NULL),
m AS (SELECT DISTINCT mth FROM a ORDER BY mth DESC LIMIT 2),
r AS (SELECT a.* FROM a WHERE mth IN (SELECT mth FROM m)),
l AS (SELECT max(dt) AS last_dt FROM r WHERE mth = (SELECT max(mth) FROM m)),
k AS (SELECT r.* FROM r, l WHERE r.dt <= l.last_dt),
days AS (SELECT DISTINCT mth, case_type, dt FROM k),
ags AS (SELECT DISTINCT mth, case_type, collector_ins FROM k),
cells AS (
  SELECT ags.mth, ags.case_type, ags.collector_ins, days.dt,
         coalesce(sum(k.repaid_principal), 0) AS repaid, coalesce(sum(k.mtd_daily_assign_amt), 0) AS assign
  FROM ags JOIN days USING (mth, case_type)
  LEFT JOIN k ON k.mth = ags.mth AND k.case_type = ags.case_type AND k.collector_ins = ags.collector_ins AND k.dt = days.dt
  GROUP BY 1, 2, 3, 4),
cum AS (
  SELECT mth, case_type, collector_ins, dt,
         sum(repaid) OVER (PARTITION BY mth, case_type, collector_ins ORDER BY dt) AS cum_repaid,
         sum(assign) OVER (PARTITION BY mth, case_type, collector_ins ORDER BY dt) AS cum_assign
  FROM cells)
SELECT mth, case_type, collector_ins, dt, CAST(cum_repaid AS DECIMAL(28,2)) AS cum_repaid,
       CAST(cum_assign AS DECIMAL(28,2)) AS cum_assign,
       CASE WHEN cum_assign = 0 THEN 0.0 ELSE 100.0 * CAST(cum_repaid AS DOUBLE) / CAST(cum_assign AS DOUBLE) END
         AS recovery_rate_pct
FROM cum
