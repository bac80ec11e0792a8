-- Mean call minutes per eligible collector-day, with the previous month of the same slot.
WITH kept AS (
  SELECT area_type, area_ranking_type, strftime(p_date, '%Y-%m') AS p_month,
         'WK' || CAST(CAST(ceil(day(p_date) / 7.0) AS INTEGER) AS VARCHAR)
           || '-WD' || CAST(dayofweek(p_date) + 1 AS VARCHAR) AS scope_x,
         CAST(calling_minutes AS DOUBLE) AS minutes
  FROM collector_days
  WHERE p_date >= date_trunc('month', $T - INTERVAL 60 DAY) AND p_date <= $T
    AND case_stock_cnt > 0
    AND calling_minutes + wa_minutes > 60
    AND is_red_day = '0'
    AND collector_name IS NOT NULL
    AND NOT (contains(collector_name, 'TL') OR contains(collector_name, 'PreCall') OR contains(collector_name, 'precall'))
), monthly AS (
  SELECT area_type, area_ranking_type, p_month, scope_x, avg(minutes) AS avg_eff_worktime
  FROM kept GROUP BY 1, 2, 3, 4
)
SELECT area_type, area_ranking_type, p_month, scope_x, avg_eff_worktime,
       lag(avg_eff_worktime) OVER (PARTITION BY area_type, area_ranking_type, scope_x ORDER BY p_month) AS last_avg_eff_worktime,
       CASE WHEN p_month = strftime($T - INTERVAL 1 DAY, '%Y-%m')
            THEN avg_eff_worktime - lag(avg_eff_worktime) OVER (PARTITION BY area_type, area_ranking_type, scope_x ORDER BY p_month)
       END AS diff_avg_eff_worktime
FROM monthly
