-- Day 1-31 x S1-S3 x the three latest months of the S-module curve (scope all).
WITH c AS (SELECT * FROM $stage_recovery_curve),
m AS (SELECT p_month, CAST(4 - row_number() OVER (ORDER BY p_month DESC) AS INTEGER) AS month_rank
      FROM (SELECT DISTINCT p_month FROM c) ORDER BY p_month DESC LIMIT 3),
g AS (SELECT t.case_type, CAST(d.day AS INTEGER) AS day, CAST(r.month_rank AS INTEGER) AS month_rank
      FROM (VALUES ('S1'), ('S2'), ('S3')) t(case_type), range(1, 32) d(day), (VALUES (1), (2), (3)) r(month_rank))
SELECT 'all' AS scope, g.case_type, g.day, g.month_rank, m.p_month, c.recovery_rate_pct
FROM g LEFT JOIN m ON g.month_rank = m.month_rank
LEFT JOIN c ON c.case_type = g.case_type AND c.p_month = m.p_month AND c.day = g.day
