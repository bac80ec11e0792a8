-- Month-end forecast of each bucket's recovery rate from the gains of earlier months after the same day.
WITH l AS (
  SELECT case_type AS bucket, p_month, p_date, assigned_principal AS a, overdue_added_principal AS o, repaid_principal AS r
  FROM stage_ledger WHERE case_type IN ('S1', 'S2', 'S3', 'M2')
  UNION ALL SELECT 'M2-M6', p_month, p_date, assigned_principal, overdue_added_principal, repaid_principal
  FROM aging_ledger WHERE installment_max_overdue_days BETWEEN 31 AND 180),
d AS (SELECT bucket, p_month AS m, CAST(day(p_date) AS INTEGER) AS day, coalesce(sum(a), 0) + coalesce(sum(o), 0) AS base, sum(r) AS paid
      FROM l WHERE p_month <= strftime($T - INTERVAL 1 DAY, '%Y-%m') AND p_date <= $T GROUP BY 1, 2, 3 HAVING sum(r) IS NOT NULL),
c AS (SELECT bucket, m, day, sum(base) OVER w AS b, sum(paid) OVER w AS p FROM d WINDOW w AS (PARTITION BY bucket, m ORDER BY day)),
q AS (SELECT bucket, m, day, CASE WHEN b > 0 THEN 100.0 * CAST(p AS DOUBLE) / CAST(b AS DOUBLE) ELSE 0.0 END AS rate FROM c),
n AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY m DESC, day DESC) = 1),
g AS (SELECT q.bucket, q.m, arg_max(q.rate, q.day) - coalesce(arg_max(q.rate, q.day) FILTER (q.day <= n.day), 0) AS gain
      FROM q JOIN n ON q.bucket = n.bucket AND q.m < n.m GROUP BY 1, 2),
e AS (SELECT y.bucket, y.m, abs(any_value(y.gain) - avg(x.gain)) AS err FROM g y JOIN g x ON x.bucket = y.bucket AND x.m < y.m GROUP BY 1, 2)
SELECT n.bucket, n.m AS month, n.day, n.rate AS current_pct,
       n.rate + (SELECT avg(gain) FROM g WHERE g.bucket = n.bucket) AS forecast_pct,
       n.rate + (SELECT min(gain) FROM g WHERE g.bucket = n.bucket) AS low_pct,
       n.rate + (SELECT max(gain) FROM g WHERE g.bucket = n.bucket) AS high_pct,
       (SELECT avg(err) FROM e WHERE e.bucket = n.bucket) AS error_pp
FROM n
