-- One-day overdue rate of the twelve latest Sunday-start weeks.
WITH d AS (SELECT *, CAST(billing_date - CAST(dayofweek(billing_date) AS INTEGER) AS DATE) AS week_start
           FROM $m0_billing WHERE billing_date <= $T - INTERVAL 1 DAY),
w AS (SELECT DISTINCT week_start FROM d ORDER BY week_start DESC LIMIT 12),
g AS (
  SELECT week_start,
         CAST(sum(coalesce(billing_principal, 0)) AS DECIMAL(28,2)) AS billing_principal,
         CAST(sum(coalesce(c_billing_principal_pastdue_1d, 0)) AS DECIMAL(28,2)) AS pd1
  FROM d WHERE week_start IN (SELECT week_start FROM w) GROUP BY 1)
SELECT week_start, billing_principal, pd1,
       CASE WHEN billing_principal > 0 THEN 100.0 * CAST(pd1 AS DOUBLE) / CAST(billing_principal AS DOUBLE) ELSE 0.0 END
         AS overdue_rate_pct
FROM g
