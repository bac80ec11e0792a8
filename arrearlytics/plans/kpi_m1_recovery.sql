-- M1 month-to-date recovery per segment on its latest day against the same day
-- of the previous month present, or that month's last day when the day is missing or null.
WITH c AS (SELECT * FROM $m1_recovery_curve),
mo AS (SELECT segment, assigned_month, row_number() OVER (PARTITION BY segment ORDER BY assigned_month DESC) AS rn
       FROM (SELECT DISTINCT segment, assigned_month FROM c)),
cur AS (SELECT c.segment, c.assigned_month AS cm, arg_max(c.recovery_rate_pct, c.month_day) AS v, max(c.month_day) AS anchor
        FROM c JOIN mo ON mo.segment = c.segment AND mo.assigned_month = c.assigned_month AND mo.rn = 1 GROUP BY 1, 2),
prv AS (SELECT c.segment, c.assigned_month AS pm, arg_max(c.recovery_rate_pct, c.month_day) AS last_v
        FROM c JOIN mo ON mo.segment = c.segment AND mo.assigned_month = c.assigned_month AND mo.rn = 2 GROUP BY 1, 2),
j AS (SELECT cur.segment, cur.cm, cur.v, prv.pm,
             coalesce((SELECT p.recovery_rate_pct FROM c p WHERE p.segment = cur.segment AND p.assigned_month = prv.pm
                         AND p.month_day = cur.anchor), prv.last_v) AS pv
      FROM cur LEFT JOIN prv USING (segment)),
n AS (SELECT * FROM (VALUES ('overall', 'mth_mtdcolrate_m1'), ('new', 'mth_mtdcolrate_m1new'), ('old', 'mth_mtdcolrate_m1old')) x(segment, name)),
s AS (SELECT n.name, j.cm, j.v, j.pm, j.pv FROM n LEFT JOIN j USING (segment))
SELECT name AS kpi, v AS value, cm AS period, CAST(NULL AS VARCHAR) AS previous_period FROM s
UNION ALL
SELECT name || '_dif', CASE WHEN pm IS NULL THEN CASE WHEN cm IS NOT NULL THEN 0.0 END ELSE v - pv END, cm, pm FROM s
