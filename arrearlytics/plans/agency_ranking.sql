-- Current-month agencies ranked per case type on the last aligned day, with the ranking line.
WITH c AS (SELECT * FROM $agency_recovery_curve),
t AS (SELECT case_type, max(mth) AS cur_mth FROM c GROUP BY 1),
cur AS (SELECT DISTINCT c.case_type, c.collector_ins FROM c JOIN t ON c.case_type = t.case_type AND c.mth = t.cur_mth),
cmp AS (SELECT * FROM $agency_month_comparison),
last AS (SELECT cmp.* FROM cmp JOIN (SELECT case_type, max(dt) AS dt FROM cmp GROUP BY 1) l USING (case_type, dt)
         WHERE (cmp.case_type, cmp.collector_ins) IN (SELECT (case_type, collector_ins) FROM cur)),
r AS (SELECT case_type, collector_ins, cur_rate_pct,
             row_number() OVER (PARTITION BY case_type ORDER BY cur_rate_pct DESC, collector_ins ASC) AS rnk,
             count(*) OVER (PARTITION BY case_type) AS n
      FROM last),
e AS (SELECT *, collector_ins || '（' || printf('%.2f', round(cur_rate_pct, 2)) || '%）' AS entry FROM r),
lines AS (
  SELECT case_type,
         CASE WHEN max(n) <= 8 THEN string_agg(entry, ' > ' ORDER BY rnk)
              ELSE string_agg(CASE WHEN rnk <= 5 THEN entry END, ' > ' ORDER BY rnk) || ' > ... > ' ||
                   max(CASE WHEN rnk = n THEN entry END) END AS ranking_text
  FROM e GROUP BY 1)
SELECT e.case_type, e.collector_ins, CAST(e.rnk AS INTEGER) AS rank, e.cur_rate_pct, lines.ranking_text
FROM e JOIN lines USING (case_type)
