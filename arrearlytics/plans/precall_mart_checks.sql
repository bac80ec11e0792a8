-- Check findings of the two dialler marts; null and NaN values pass range rules.
WITH p AS (SELECT * FROM $precall_task), k AS (SELECT * FROM $precall_afterkeep),
x AS (
  SELECT 'precall_task' AS dataset, 'not_empty' AS rule, 'fail' AS severity, CASE WHEN (SELECT count(*) FROM p) = 0 THEN 1 ELSE 0 END AS v
  UNION ALL SELECT 'precall_task', 'null_stage', 'fail', (SELECT count(*) FROM p WHERE stage IS NULL)
  UNION ALL SELECT 'precall_task', 'mode_domain', 'fail', (SELECT count(*) FROM p WHERE pre_type IS NULL OR pre_type NOT IN ('full_time', 'manual'))
  UNION ALL SELECT 'precall_task', 'duplicate_key', 'fail',
         (SELECT count(*) FROM (SELECT call_date, pre_type, stage FROM p GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'precall_task', 'eff_duration_range', 'fail',
         (SELECT count(*) FROM p WHERE NOT isnan(eff_duration_ratio) AND (eff_duration_ratio < 0 OR eff_duration_ratio > 10))
  UNION ALL SELECT 'precall_task', 'ratio_range', 'fail',
         (SELECT count(*) FROM p WHERE (NOT isnan(conn_loss_ratio) AND (conn_loss_ratio < 0 OR conn_loss_ratio > 1))
                                    OR (NOT isnan(conn_ratio) AND (conn_ratio < 0 OR conn_ratio > 1))
                                    OR (NOT isnan(vm_ratio_agent_conn) AND (vm_ratio_agent_conn < 0 OR vm_ratio_agent_conn > 1)))
  UNION ALL SELECT 'precall_afterkeep', 'not_empty', 'fail', CASE WHEN (SELECT count(*) FROM k) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'precall_afterkeep', 'null_stage', 'fail', (SELECT count(*) FROM k WHERE stage IS NULL)
  UNION ALL SELECT 'precall_afterkeep', 'mode_domain', 'fail', (SELECT count(*) FROM k WHERE type IS NULL OR type NOT IN ('full_time', 'manual'))
  UNION ALL SELECT 'precall_afterkeep', 'duplicate_key', 'fail',
         (SELECT count(*) FROM (SELECT dt, type, stage FROM k GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'precall_afterkeep', 'date_shape', 'fail',
         (SELECT count(*) FROM k WHERE dt IS NULL OR NOT regexp_full_match(replace(dt, '-', ''), '[0-9]{8}'))
  UNION ALL SELECT 'precall_afterkeep', 'rate_range', 'fail',
         (SELECT count(*) FROM k WHERE (NOT isnan(keep_rate) AND (keep_rate < 0 OR keep_rate > 1))
                                    OR (NOT isnan(conn_rate_afterkeep) AND (conn_rate_afterkeep < 0 OR conn_rate_afterkeep > 1)))
  UNION ALL SELECT 'precall_afterkeep', 'negative_calls', 'fail', (SELECT count(*) FROM k WHERE avg_callcnt_percase_afterkeep < 0))
SELECT dataset, rule, severity, v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM x
