-- Per staffing mode and case group: monthly daily caseload, staff and caseload
-- per collector (missing as 0, all-zero groups dropped), plus per-mode 'all' rows.
WITH c AS (SELECT * FROM $case_stock),
ro AS (SELECT * FROM $caseload_rollup),
grid AS (SELECT DISTINCT m.mth, x.col_type, x.case_group_type
         FROM (SELECT DISTINCT mth FROM c) m, (SELECT DISTINCT col_type, case_group_type FROM c) x),
cells AS (SELECT grid.mth, grid.col_type, grid.case_group_type,
                 coalesce(c.avg_case_stock_cnt_daily, 0.0) AS cases, coalesce(c.avg_num_col_daily, 0.0) AS staff,
                 coalesce(c.avg_case_stock_cnt_daily_percol, 0.0) AS percol
          FROM grid LEFT JOIN c USING (mth, col_type, case_group_type)),
keep AS (SELECT col_type, case_group_type FROM cells GROUP BY 1, 2
         HAVING max(greatest(abs(cases), abs(staff), abs(percol))) > 0),
tot AS (SELECT mth, col_type, sum(cases) AS cases, sum(staff) AS staff FROM cells GROUP BY 1, 2)
SELECT mth, col_type, case_group_type, cases, staff, percol FROM cells
WHERE (col_type, case_group_type) IN (SELECT (col_type, case_group_type) FROM keep)
UNION ALL
SELECT tot.mth, tot.col_type, 'all', tot.cases, tot.staff, ro.percol
FROM tot LEFT JOIN ro ON ro.mth = tot.mth AND ro.segment = tot.col_type
