-- Twelve latest weeks x observed call types: calls (0 when missing), connect
-- rate in percent (null when missing), weekly totals and shares.
WITH c AS (SELECT * FROM $connect_rate),
wk AS (SELECT DISTINCT year, week_num FROM c ORDER BY year DESC, week_num DESC LIMIT 12),
r AS (SELECT c.* FROM c JOIN wk USING (year, week_num)),
ty AS (SELECT DISTINCT call_type FROM r),
g AS (SELECT wk.year, wk.week_num, ty.call_type, coalesce(r.call_cnt, 0) AS call_cnt, r.connect_rate * 100.0 AS connect_rate_pct
      FROM wk, ty LEFT JOIN r ON r.year = wk.year AND r.week_num = wk.week_num AND r.call_type = ty.call_type),
t AS (SELECT year, week_num, sum(call_cnt) AS week_calls FROM g GROUP BY 1, 2)
SELECT g.year, g.week_num, g.call_type, CAST(g.call_cnt AS BIGINT) AS call_cnt, g.connect_rate_pct,
       CAST(t.week_calls AS BIGINT) AS week_calls,
       CASE WHEN t.week_calls <> 0 THEN 100.0 * g.call_cnt / t.week_calls END AS share_pct
FROM g JOIN t USING (year, week_num)
