-- Daily predictive-dialler ratios per task mode and stage over the last 60 days.
WITH tasks AS (
  SELECT DISTINCT dt, task_id, num_ins, type, pre_type FROM (
    SELECT dt, id AS task_id, type,
           CASE WHEN type = 'AT' THEN 'full_time' WHEN type = 'MT' THEN 'manual' END AS pre_type,
           CASE WHEN q_raw IS NULL OR q_raw = 'null' THEN NULL
                ELSE length(q_raw) - length(replace(q_raw, ',', '')) + 1 END AS num_ins
    FROM (SELECT *, CASE WHEN json_valid(incoming_config) THEN json_extract(incoming_config, '$.queueIds')::VARCHAR END AS q_raw
          FROM dial_tasks WHERE deleted = 'T')
  )
), joined AS (
  SELECT b.*, t.pre_type
  FROM dial_batches b JOIN tasks t ON t.task_id = b.task_id AND t.dt = strftime(b.call_create_date, '%Y%m%d')
  WHERE t.pre_type IS NOT NULL AND b.stage IS NOT NULL AND b.task_id NOT IN (184, 336)
    AND b.call_create_date >= $T - INTERVAL 60 DAY AND b.call_create_date <= $T
)
SELECT call_create_date AS call_date, pre_type, stage,
       CASE WHEN sum(conn_cnt) <> 0 THEN CAST(sum(conn_cnt - agent_conn_cnt) AS DOUBLE) / sum(conn_cnt) END AS conn_loss_ratio,
       CASE WHEN sum(call_cnt) <> 0 THEN CAST(sum(conn_cnt) AS DOUBLE) / sum(call_cnt) END AS conn_ratio,
       CASE WHEN sum(batch_duration / 1000.0) <> 0 THEN CAST(sum(avg_eff_duration) AS DOUBLE) / sum(batch_duration / 1000.0) END AS eff_duration_ratio,
       CASE WHEN sum(agent_conn_cnt) <> 0 THEN CAST(sum(agent_conn_vm_cnt) AS DOUBLE) / sum(agent_conn_cnt) END AS vm_ratio_agent_conn
FROM joined
GROUP BY 1, 2, 3
