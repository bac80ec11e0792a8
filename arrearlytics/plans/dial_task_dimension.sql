-- Distinct deleted-flag dialler task-days with queue count and task mode.
SELECT DISTINCT dt, id AS task_id,
       CAST(CASE WHEN q_raw IS NULL OR q_raw = 'null' THEN NULL
                 ELSE length(q_raw) - length(replace(q_raw, ',', '')) + 1 END AS INTEGER) AS num_ins,
       type,
       CASE WHEN type = 'AT' THEN 'full_time' WHEN type = 'MT' THEN 'manual' END AS pre_type
FROM (SELECT *, CASE WHEN json_valid(incoming_config) THEN json_extract(incoming_config, '$.queueIds')::VARCHAR END AS q_raw
      FROM dial_tasks WHERE deleted = 'T')
