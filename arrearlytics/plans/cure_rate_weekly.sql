-- k-day cure rates (k = 1, 3, 7, 15, 30) per Sunday week, twelve latest weeks;
-- the whole week must have aged k+1 days.
WITH d AS (SELECT *, CAST(billing_date - CAST(dayofweek(billing_date) AS INTEGER) AS DATE) AS week_start
           FROM $m0_billing WHERE billing_date <= $T - INTERVAL 1 DAY),
w AS (SELECT DISTINCT week_start FROM d ORDER BY week_start DESC LIMIT 12),
g AS (
  SELECT week_start,
         sum(coalesce(c_billing_principal_pastdue_1d, 0)) AS pd1,
         sum(coalesce(c_billing_principal_pastdue_2d, 0)) AS pd2,
         sum(coalesce(c_billing_principal_pastdue_4d, 0)) AS pd4,
         sum(coalesce(c_billing_principal_pastdue_8d, 0)) AS pd8,
         sum(coalesce(c_billing_principal_pastdue_16d, 0)) AS pd16,
         sum(coalesce(c_billing_principal_pastdue_31d, 0)) AS pd31
  FROM d WHERE week_start IN (SELECT week_start FROM w) GROUP BY 1),
k AS (
  SELECT week_start, 1 AS horizon_days, pd1, pd2 AS pdj FROM g
  UNION ALL SELECT week_start, 3, pd1, pd4 FROM g
  UNION ALL SELECT week_start, 7, pd1, pd8 FROM g
  UNION ALL SELECT week_start, 15, pd1, pd16 FROM g
  UNION ALL SELECT week_start, 30, pd1, pd31 FROM g)
SELECT week_start, CAST(horizon_days AS INTEGER) AS horizon_days, CAST(pd1 AS DECIMAL(28,2)) AS pd1,
       CASE WHEN pd1 > 0 AND week_start + INTERVAL (6 + horizon_days + 1) DAY <= $T
            THEN 100.0 * CAST(pd1 - pdj AS DOUBLE) / CAST(pd1 AS DOUBLE) END AS cure_rate_pct
FROM k
