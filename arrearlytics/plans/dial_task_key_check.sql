-- Dialler task-days with more than one distinct version in the task dimension.
SELECT dt, task_id, CAST(count(*) AS BIGINT) AS versions
FROM $dial_task_dimension
GROUP BY dt, task_id
HAVING count(*) > 1
