-- Day 1-31 x the three latest months per M1 segment: placed volume (0 on a
-- missing day inside the month, null past its end), rate and heat per segment.
WITH c AS (SELECT * FROM $m1_recovery_curve),
m AS (SELECT assigned_month, CAST(4 - row_number() OVER (ORDER BY assigned_month DESC) AS INTEGER) AS month_rank
      FROM (SELECT DISTINCT assigned_month FROM c) ORDER BY assigned_month DESC LIMIT 3),
g AS (SELECT s.segment, CAST(d.day AS INTEGER) AS day, CAST(r.month_rank AS INTEGER) AS month_rank
      FROM (VALUES ('new'), ('old'), ('overall')) s(segment), range(1, 32) d(day), (VALUES (1), (2), (3)) r(month_rank)),
cells AS (
  SELECT g.segment, g.day, g.month_rank, m.assigned_month,
         CASE WHEN m.assigned_month IS NOT NULL
                   AND g.day <= day(last_day(CAST(m.assigned_month || '-01' AS DATE)))
              THEN coalesce(c.assigned_principal, CAST(0 AS DECIMAL(28,2))) END AS assigned_principal,
         c.recovery_rate_pct
  FROM g LEFT JOIN m ON g.month_rank = m.month_rank
  LEFT JOIN c ON c.segment = g.segment AND c.assigned_month = m.assigned_month AND c.month_day = g.day),
b AS (SELECT segment, min(recovery_rate_pct) AS lo0, max(recovery_rate_pct) AS hi0 FROM cells GROUP BY 1),
w AS (SELECT segment, CASE WHEN hi0 - lo0 < 0.001 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN hi0 - lo0 < 0.001 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b)
SELECT cells.segment, day, month_rank, assigned_month, CAST(assigned_principal AS DECIMAL(28,2)) AS assigned_principal,
       recovery_rate_pct,
       CASE WHEN recovery_rate_pct IS NOT NULL THEN (recovery_rate_pct - w.lo) / (w.hi - w.lo) END AS heat
FROM cells JOIN w USING (segment)
