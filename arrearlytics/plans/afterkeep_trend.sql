-- Daily after-keep ratios over T-59..T as long rows with key-point flags.
WITH p AS (SELECT type, stage, try_strptime(replace(dt, '-', ''), '%Y%m%d')::DATE AS dt, keep_rate,
                  avg_callcnt_percase_afterkeep, conn_rate_afterkeep FROM $precall_afterkeep),
q AS (SELECT * FROM p WHERE dt BETWEEN $T - INTERVAL 59 DAY AND $T),
u AS (
  SELECT type, stage, dt, 'keep_rate' AS metric, keep_rate AS value FROM q
  UNION ALL SELECT type, stage, dt, 'avg_callcnt_percase_afterkeep', avg_callcnt_percase_afterkeep FROM q
  UNION ALL SELECT type, stage, dt, 'conn_rate_afterkeep', conn_rate_afterkeep FROM q),
v AS (SELECT * FROM u WHERE value IS NOT NULL AND NOT isnan(value)),
k AS (SELECT *, max(dt) OVER (PARTITION BY type, stage, metric) AS latest,
             row_number() OVER (PARTITION BY type, stage, metric ORDER BY value DESC, dt) AS hi_rank,
             row_number() OVER (PARTITION BY type, stage, metric ORDER BY value ASC, dt) AS lo_rank
      FROM v)
SELECT type, stage, dt, metric, value, dt = latest AS is_latest,
       date_diff('day', dt, latest) > 0 AND date_diff('day', dt, latest) % 7 = 0 AS is_weekly,
       hi_rank = 1 AS is_max, lo_rank = 1 AS is_min
FROM k
