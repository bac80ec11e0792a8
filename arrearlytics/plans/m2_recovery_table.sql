-- Day 1-31 x the three latest months of the M2 curve, with a heat score over the grid.
WITH c AS (SELECT * FROM $m2_recovery_curve),
m AS (SELECT p_month, CAST(4 - row_number() OVER (ORDER BY p_month DESC) AS INTEGER) AS month_rank
      FROM (SELECT DISTINCT p_month FROM c) ORDER BY p_month DESC LIMIT 3),
g AS (SELECT CAST(d.day AS INTEGER) AS day, CAST(r.month_rank AS INTEGER) AS month_rank
      FROM range(1, 32) d(day), (VALUES (1), (2), (3)) r(month_rank)),
cells AS (SELECT g.day, g.month_rank, m.p_month, c.recovery_rate_pct
          FROM g LEFT JOIN m ON g.month_rank = m.month_rank
          LEFT JOIN c ON c.p_month = m.p_month AND c.day = g.day),
b AS (SELECT min(recovery_rate_pct) AS lo, max(recovery_rate_pct) AS hi FROM cells),
w AS (SELECT CASE WHEN hi - lo < 0.001 THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN hi - lo < 0.001 THEN hi + 0.5 ELSE hi END AS hi FROM b)
SELECT day, month_rank, p_month, recovery_rate_pct,
       CASE WHEN recovery_rate_pct IS NOT NULL THEN (recovery_rate_pct - w.lo) / (w.hi - w.lo) END AS heat
FROM cells, w
