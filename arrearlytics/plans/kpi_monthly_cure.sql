-- Latest eligible monthly 7- and 30-day cure rates and their changes.  A 7-day
-- rate counts when its 8-day balance over rows up to T-8 is positive.
WITH c AS (
  SELECT CASE WHEN day($T) <= 8 THEN day($T - INTERVAL 8 DAY) ELSE day($T - INTERVAL 1 DAY) END AS cutoff_day,
         day($T) <= 8 AS hide_current),
d AS (SELECT m.*, c.hide_current FROM $m0_billing m, c
      WHERE billing_date <= $T - INTERVAL 1 DAY AND day(billing_date) <= c.cutoff_day),
g AS (
  SELECT strftime(billing_date, '%Y-%m') AS month, any_value(hide_current) AS hide,
         sum(CASE WHEN billing_date <= $T - INTERVAL 8 DAY THEN coalesce(c_billing_principal_pastdue_1d, 0) ELSE 0 END) AS a1,
         sum(CASE WHEN billing_date <= $T - INTERVAL 8 DAY THEN coalesce(c_billing_principal_pastdue_8d, 0) ELSE 0 END) AS a8,
         sum(CASE WHEN billing_date <= $T - INTERVAL 31 DAY THEN coalesce(c_billing_principal_pastdue_1d, 0) ELSE 0 END) AS b1,
         sum(CASE WHEN billing_date <= $T - INTERVAL 31 DAY THEN coalesce(c_billing_principal_pastdue_31d, 0) ELSE 0 END) AS b31
  FROM d GROUP BY 1),
r AS (
  SELECT month,
         CASE WHEN a1 > 0 AND a8 > 0 AND NOT (hide AND month = strftime($T, '%Y-%m'))
              THEN 100.0 * CAST(a1 - a8 AS DOUBLE) / CAST(a1 AS DOUBLE) END AS r7,
         CASE WHEN b1 > 0 AND b31 > 0 AND NOT (hide AND month = strftime($T, '%Y-%m'))
              THEN 100.0 * CAST(b1 - b31 AS DOUBLE) / CAST(b1 AS DOUBLE) END AS r30
  FROM g),
u AS (SELECT 'mth_colrate7d' AS name, month, r7 AS rate FROM r WHERE r7 IS NOT NULL
      UNION ALL SELECT 'mth_colrate30d', month, r30 FROM r WHERE r30 IS NOT NULL),
e AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY month DESC) AS rn FROM u),
s AS (SELECT n.name, max(CASE WHEN rn = 1 THEN rate END) AS cur, max(CASE WHEN rn = 1 THEN month END) AS cm,
             max(CASE WHEN rn = 2 THEN rate END) AS prev, max(CASE WHEN rn = 2 THEN month END) AS pm
      FROM (VALUES ('mth_colrate7d'), ('mth_colrate30d')) n(name) LEFT JOIN e ON e.name = n.name GROUP BY n.name)
SELECT name AS kpi, cur AS value, cm AS period, CAST(NULL AS VARCHAR) AS previous_period FROM s
UNION ALL
SELECT name || '_dif', CASE WHEN pm IS NULL THEN CASE WHEN cm IS NOT NULL THEN 0.0 END ELSE cur - prev END, cm, pm FROM s
