-- Monthly 7- and 30-day cure rates per merged-order indicator (balance day 8).
WITH c AS (
  SELECT CASE WHEN day($T) <= 8 THEN day($T - INTERVAL 8 DAY) ELSE day($T - INTERVAL 1 DAY) END AS cutoff_day,
         day($T) <= 8 AS hide_current),
d AS (SELECT m.*, c.cutoff_day, c.hide_current FROM $m0_billing_grouped m, c
      WHERE billing_date <= $T - INTERVAL 1 DAY AND day(billing_date) <= c.cutoff_day),
g AS (
  SELECT strftime(billing_date, '%Y-%m') AS month, c_billing_user_overdue_ind,
         any_value(cutoff_day) AS cutoff_day, any_value(hide_current) AS hide_current,
         sum(coalesce(c_billing_principal_pastdue_1d, 0)) AS pd1,
         sum(CASE WHEN billing_date <= $T - INTERVAL 8 DAY THEN coalesce(c_billing_principal_pastdue_1d, 0) ELSE 0 END) AS a1,
         sum(CASE WHEN billing_date <= $T - INTERVAL 8 DAY THEN coalesce(c_billing_principal_pastdue_8d, 0) ELSE 0 END) AS a8,
         sum(CASE WHEN billing_date <= $T - INTERVAL 31 DAY THEN coalesce(c_billing_principal_pastdue_1d, 0) ELSE 0 END) AS b1,
         sum(CASE WHEN billing_date <= $T - INTERVAL 31 DAY THEN coalesce(c_billing_principal_pastdue_31d, 0) ELSE 0 END) AS b31
  FROM d GROUP BY 1, 2)
SELECT month, CAST(c_billing_user_overdue_ind AS INTEGER) AS c_billing_user_overdue_ind,
       CAST(cutoff_day AS INTEGER) AS cutoff_day, CAST(pd1 AS DECIMAL(28,2)) AS pd1,
       CASE WHEN a1 > 0 AND NOT (hide_current AND month = strftime($T, '%Y-%m'))
            THEN 100.0 * CAST(a1 - a8 AS DOUBLE) / CAST(a1 AS DOUBLE) END AS cure_7d_pct,
       CASE WHEN b1 > 0 AND b31 > 0 AND NOT (hide_current AND month = strftime($T, '%Y-%m'))
            THEN 100.0 * CAST(b1 - b31 AS DOUBLE) / CAST(b1 AS DOUBLE) END AS cure_30d_pct
FROM g
