-- Latest eligible 7-day monthly cure rate per merged-order indicator, with its change.
WITH c AS (
  SELECT CASE WHEN day($T) <= 8 THEN day($T - INTERVAL 8 DAY) ELSE day($T - INTERVAL 1 DAY) END AS cutoff_day,
         day($T) <= 8 AS hide_current),
d AS (SELECT m.*, c.hide_current FROM $m0_billing_grouped m, c
      WHERE billing_date <= $T - INTERVAL 1 DAY AND day(billing_date) <= c.cutoff_day),
g AS (
  SELECT strftime(billing_date, '%Y-%m') AS month, c_billing_user_overdue_ind AS ind, any_value(hide_current) AS hide,
         sum(CASE WHEN billing_date <= $T - INTERVAL 8 DAY THEN coalesce(c_billing_principal_pastdue_1d, 0) ELSE 0 END) AS a1,
         sum(CASE WHEN billing_date <= $T - INTERVAL 8 DAY THEN coalesce(c_billing_principal_pastdue_8d, 0) ELSE 0 END) AS a8
  FROM d GROUP BY 1, 2),
e AS (SELECT ind, month, 100.0 * CAST(a1 - a8 AS DOUBLE) / CAST(a1 AS DOUBLE) AS rate,
             row_number() OVER (PARTITION BY ind ORDER BY month DESC) AS rn
      FROM g WHERE a1 > 0 AND a8 > 0 AND NOT (hide AND month = strftime($T, '%Y-%m'))),
s AS (SELECT n.ind, max(CASE WHEN rn = 1 THEN rate END) AS cur, max(CASE WHEN rn = 1 THEN month END) AS cm,
             max(CASE WHEN rn = 2 THEN rate END) AS prev, max(CASE WHEN rn = 2 THEN month END) AS pm
      FROM (VALUES (0), (1)) n(ind) LEFT JOIN e ON e.ind = n.ind GROUP BY n.ind)
SELECT 'mth_colrate7d_ind' || ind AS kpi, cur AS value, cm AS period, CAST(NULL AS VARCHAR) AS previous_period FROM s
UNION ALL
SELECT 'mth_colrate7d_ind' || ind || '_dif', CASE WHEN pm IS NULL THEN CASE WHEN cm IS NOT NULL THEN 0.0 END ELSE cur - prev END,
       cm, pm FROM s
