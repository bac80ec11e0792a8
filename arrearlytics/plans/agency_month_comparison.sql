-- Previous versus current month agency rates on aligned days; without a
-- shared day, days 1..max with each month's rate carried forward (0 before).
WITH c AS (SELECT * FROM $agency_recovery_curve),
t AS (SELECT case_type, max(mth) AS cur_mth, min(mth) AS prev_mth FROM c GROUP BY 1),
pd AS (SELECT DISTINCT c.case_type, c.dt FROM c JOIN t ON c.case_type = t.case_type AND c.mth = t.prev_mth),
cd AS (SELECT DISTINCT c.case_type, c.dt FROM c JOIN t ON c.case_type = t.case_type AND c.mth = t.cur_mth),
shared AS (SELECT case_type, dt FROM pd INTERSECT SELECT case_type, dt FROM cd),
fallback AS (
  SELECT x.case_type, CAST(s.dt AS INTEGER) AS dt
  FROM (SELECT case_type, max(dt) AS max_dt FROM c GROUP BY 1) x, range(1, 32) s(dt)
  WHERE s.dt <= x.max_dt AND x.case_type NOT IN (SELECT case_type FROM shared)),
spine AS (SELECT * FROM shared UNION ALL SELECT * FROM fallback),
ags AS (SELECT DISTINCT case_type, collector_ins FROM c),
g AS (SELECT ags.case_type, ags.collector_ins, spine.dt, t.prev_mth, t.cur_mth
      FROM ags JOIN spine USING (case_type) JOIN t USING (case_type))
SELECT g.case_type, g.collector_ins, g.dt, g.prev_mth, g.cur_mth,
       coalesce((SELECT p.recovery_rate_pct FROM c p WHERE p.case_type = g.case_type AND p.collector_ins = g.collector_ins
                   AND p.mth = g.prev_mth AND p.dt <= g.dt ORDER BY p.dt DESC LIMIT 1), 0.0) AS prev_rate_pct,
       coalesce((SELECT q.recovery_rate_pct FROM c q WHERE q.case_type = g.case_type AND q.collector_ins = g.collector_ins
                   AND q.mth = g.cur_mth AND q.dt <= g.dt ORDER BY q.dt DESC LIMIT 1), 0.0) AS cur_rate_pct
FROM g
