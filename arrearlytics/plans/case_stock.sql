-- Monthly caseload per case group and staffing mode, from daily stock and working staff.
WITH kept AS (
  SELECT substr(dt, 1, 6) AS mth, dt, case_group_type, collector_name, iswork, case_stock_cnt,
         CASE WHEN collector_type IN ('EM', 'BPO') AND NOT contains(collector_name, '(RB)') THEN 'non_predictive'
              WHEN collector_type IN ('EM', 'BPO', 'AP') AND contains(collector_name, '(RB)') THEN 'predictive'
              ELSE 'other' END AS col_type
  FROM case_stock_days
  WHERE substr(dt, 1, 6) BETWEEN strftime($T - INTERVAL 90 DAY, '%Y%m') AND strftime($T - INTERVAL 1 DAY, '%Y%m')
    AND area_type = 'collection_queue'
    AND is_red_day = '0'
    AND (contains(case_group_type, 'S1') OR contains(case_group_type, 'S2') OR contains(case_group_type, 'S3'))
), daily AS (
  SELECT mth, dt, case_group_type, col_type, sum(case_stock_cnt) AS stock,
         count(DISTINCT CASE WHEN iswork = 1 THEN collector_name END) AS staff
  FROM kept WHERE col_type <> 'other'
  GROUP BY 1, 2, 3, 4
), monthly AS (
  SELECT mth, case_group_type, col_type, CAST(sum(stock) AS BIGINT) AS case_stock_cnt,
         CAST(count(DISTINCT dt) AS BIGINT) AS num_dt, CAST(sum(staff) AS DOUBLE) AS staff_days
  FROM daily GROUP BY 1, 2, 3
  HAVING sum(stock) > 0
)
SELECT mth, case_group_type, col_type, case_stock_cnt, num_dt,
       case_stock_cnt::DOUBLE / num_dt AS avg_case_stock_cnt_daily,
       staff_days / num_dt AS avg_num_col_daily,
       CASE WHEN staff_days > 0 THEN (case_stock_cnt::DOUBLE / num_dt) / (staff_days / num_dt) END
         AS avg_case_stock_cnt_daily_percol
FROM monthly
