-- Direction and favourability of every headline change.
WITH k AS (SELECT kpi, value FROM $kpi_overdue UNION ALL SELECT kpi, value FROM $kpi_weekly_cure
           UNION ALL SELECT kpi, value FROM $kpi_monthly_cure UNION ALL SELECT kpi, value FROM $kpi_segment_cure
           UNION ALL SELECT kpi, value FROM $kpi_merged_share UNION ALL SELECT kpi, value FROM $kpi_m1_recovery
           UNION ALL SELECT kpi, value FROM $kpi_m2_recovery),
d AS (SELECT kpi, value, CASE WHEN value >= 0 THEN 'up' WHEN value < 0 THEN 'down' END AS direction
      FROM k WHERE kpi LIKE '%\_dif' ESCAPE '\')
SELECT kpi, value, direction,
       CASE WHEN direction IS NULL THEN NULL
            WHEN kpi IN ('rate_prin_od_dif', 'rate_cnt_od_dif') THEN direction = 'down'
            ELSE direction = 'up' END AS favourable
FROM d
