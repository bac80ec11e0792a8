-- Work time (channel total) per S-module queue label, slot and month, with the
-- change of each label and slot's latest month.
WITH w AS (SELECT * FROM $worktime_total WHERE area_type IN ('S1', 'S2', 'S3')),
l AS (SELECT *, area_type || '-' || CASE WHEN area_ranking_type IS NULL THEN area_type
                                         WHEN starts_with(area_ranking_type, area_type) THEN substr(area_ranking_type, length(area_type) + 1)
                                         ELSE area_ranking_type END AS queue_label FROM w),
x AS (SELECT queue_label, scope_x, arg_max(diff_avg_eff_worktime, p_month) AS d FROM l GROUP BY 1, 2)
SELECT 'total' AS channel, l.queue_label, l.scope_x, l.p_month, l.avg_eff_worktime, coalesce(x.d, 0.0) AS latest_diff
FROM l JOIN x USING (queue_label, scope_x)
