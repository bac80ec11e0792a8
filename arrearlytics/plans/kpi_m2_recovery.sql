-- M2 month-to-date cumulative recovery (settled rows only) on the latest day,
-- against the same day of the previous month present or its last day.
WITH d AS (SELECT * FROM $m2_class_all WHERE repaid_principal IS NOT NULL),
r AS (SELECT p_month, day,
             sum(coalesce(assigned_principal, 0) + coalesce(overdue_added_principal, 0)) OVER w AS b,
             sum(repaid_principal) OVER w AS p
      FROM d WINDOW w AS (PARTITION BY p_month ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT p_month, day, CASE WHEN b > 0 THEN 100.0 * CAST(p AS DOUBLE) / CAST(b AS DOUBLE) ELSE 0.0 END AS rate FROM r),
mo AS (SELECT p_month, row_number() OVER (ORDER BY p_month DESC) AS rn FROM (SELECT DISTINCT p_month FROM c)),
cur AS (SELECT c.p_month AS cm, arg_max(rate, day) AS v, max(day) AS anchor FROM c JOIN mo USING (p_month) WHERE rn = 1 GROUP BY 1),
prv AS (SELECT c.p_month AS pm, arg_max(rate, day) AS last_v FROM c JOIN mo USING (p_month) WHERE rn = 2 GROUP BY 1),
s AS (SELECT cur.cm, cur.v, prv.pm,
             coalesce((SELECT rate FROM c WHERE c.p_month = prv.pm AND c.day = cur.anchor), prv.last_v) AS pv
      FROM (SELECT 1) one LEFT JOIN cur ON TRUE LEFT JOIN prv ON TRUE)
SELECT 'mth_mtdcolrate_m2' AS kpi, v AS value, cm AS period, CAST(NULL AS VARCHAR) AS previous_period FROM s
UNION ALL
SELECT 'mth_mtdcolrate_m2_dif', CASE WHEN pm IS NULL THEN CASE WHEN cm IS NOT NULL THEN 0.0 END ELSE v - pv END, cm, pm FROM s
