-- Daily after-keep ratios per dialler mode and stage on working days of the last 60 days.
WITH rest AS (
  SELECT DISTINCT replace(date, '-', '') AS dt FROM holiday_calendar WHERE is_red_day = 1
)
SELECT k.dt,
       CASE WHEN contains(k.stage, 'RB') OR k.stage IN ('M2', 'M5') THEN 'full_time' ELSE 'manual' END AS type,
       k.stage,
       CASE WHEN sum(stock_case_cnt) <> 0 THEN CAST(sum(reserve_case_cnt) AS DOUBLE) / sum(stock_case_cnt) END AS keep_rate,
       CASE WHEN sum(reserve_case_cnt) <> 0 THEN CAST(sum(after_reserve_call_cnt) AS DOUBLE) / sum(reserve_case_cnt) END AS avg_callcnt_percase_afterkeep,
       CASE WHEN sum(after_reserve_call_cnt) <> 0 THEN CAST(sum(after_reserve_connect_cnt) AS DOUBLE) / sum(after_reserve_call_cnt) END AS conn_rate_afterkeep
FROM kept_case_calls k
WHERE k.stage IS NOT NULL
  AND k.dt >= strftime($T - INTERVAL 60 DAY, '%Y%m%d') AND k.dt <= strftime($T, '%Y%m%d')
  AND k.dt NOT IN (SELECT dt FROM rest)
GROUP BY 1, 2, 3
