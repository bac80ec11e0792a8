-- Monthly daily caseload, staff and caseload per collector per staffing mode and overall.
WITH c AS (SELECT * FROM $case_stock),
s AS (SELECT mth, col_type AS segment, case_stock_cnt, num_dt, avg_num_col_daily FROM c
      UNION ALL SELECT mth, 'overall', case_stock_cnt, num_dt, avg_num_col_daily FROM c),
g AS (SELECT mth, segment, sum(case_stock_cnt) AS stock, avg(num_dt) AS days, sum(avg_num_col_daily) AS num_col
      FROM s GROUP BY 1, 2),
grid AS (SELECT DISTINCT c.mth, x.segment FROM c, (VALUES ('non_predictive'), ('predictive'), ('overall')) x(segment)),
j AS (SELECT grid.mth, grid.segment, g.stock, g.days, g.num_col FROM grid LEFT JOIN g USING (mth, segment))
SELECT mth, segment,
       CASE WHEN days <> 0 THEN CAST(stock AS DOUBLE) / days END AS case_daily,
       CAST(num_col AS DOUBLE) AS num_col,
       CASE WHEN days <> 0 AND num_col <> 0 THEN (CAST(stock AS DOUBLE) / days) / num_col END AS percol
FROM j
