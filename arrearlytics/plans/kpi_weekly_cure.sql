-- Latest mature-week 7- and 15-day cure rates and their change from the mature week before.
WITH d AS (SELECT *, CAST(billing_date - CAST(dayofweek(billing_date) AS INTEGER) AS DATE) AS week_start
           FROM $m0_billing WHERE billing_date <= $T - INTERVAL 1 DAY),
g AS (SELECT week_start, sum(coalesce(c_billing_principal_pastdue_1d, 0)) AS pd1,
             sum(coalesce(c_billing_principal_pastdue_8d, 0)) AS pd8, sum(coalesce(c_billing_principal_pastdue_16d, 0)) AS pd16
      FROM d GROUP BY 1),
k AS (SELECT week_start, 7 AS k, pd1, pd8 AS pdj FROM g UNION ALL SELECT week_start, 15, pd1, pd16 FROM g),
e AS (SELECT k, week_start, 100.0 * CAST(pd1 - pdj AS DOUBLE) / CAST(pd1 AS DOUBLE) AS rate,
             row_number() OVER (PARTITION BY k ORDER BY week_start DESC) AS rn
      FROM k WHERE pd1 > 0 AND week_start + INTERVAL (6 + k + 1) DAY <= $T),
s AS (SELECT n.k, max(CASE WHEN rn = 1 THEN rate END) AS cur, max(CASE WHEN rn = 1 THEN week_start END) AS cw,
             max(CASE WHEN rn = 2 THEN rate END) AS prev, max(CASE WHEN rn = 2 THEN week_start END) AS pw
      FROM (VALUES (7), (15)) n(k) LEFT JOIN e ON e.k = n.k GROUP BY n.k)
SELECT 'wk_colrate' || k || 'd' AS kpi, cur AS value, strftime(cw, '%Y-%m-%d') AS period, CAST(NULL AS VARCHAR) AS previous_period FROM s
UNION ALL
SELECT 'wk_colrate' || k || 'd_dif', CASE WHEN pw IS NULL THEN CASE WHEN cw IS NOT NULL THEN 0.0 END ELSE cur - prev END,
       strftime(cw, '%Y-%m-%d'), strftime(pw, '%Y-%m-%d') FROM s
