-- Daily dialler ratios over T-59..T as long rows with key-point flags.
WITH p AS (SELECT * FROM $precall_task WHERE call_date BETWEEN $T - INTERVAL 59 DAY AND $T),
u AS (
  SELECT pre_type, stage, call_date, 'conn_loss_ratio' AS metric, conn_loss_ratio AS value FROM p
  UNION ALL SELECT pre_type, stage, call_date, 'conn_ratio', conn_ratio FROM p
  UNION ALL SELECT pre_type, stage, call_date, 'eff_duration_ratio', eff_duration_ratio FROM p
  UNION ALL SELECT pre_type, stage, call_date, 'vm_ratio_agent_conn', vm_ratio_agent_conn FROM p),
v AS (SELECT * FROM u WHERE value IS NOT NULL AND NOT isnan(value)),
k AS (SELECT *, max(call_date) OVER (PARTITION BY pre_type, stage, metric) AS latest,
             row_number() OVER (PARTITION BY pre_type, stage, metric ORDER BY value DESC, call_date) AS hi_rank,
             row_number() OVER (PARTITION BY pre_type, stage, metric ORDER BY value ASC, call_date) AS lo_rank
      FROM v)
SELECT pre_type, stage, call_date, metric, value, call_date = latest AS is_latest,
       date_diff('day', call_date, latest) > 0 AND date_diff('day', call_date, latest) % 7 = 0 AS is_weekly,
       hi_rank = 1 AS is_max, lo_rank = 1 AS is_min
FROM k
