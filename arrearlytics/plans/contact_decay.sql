-- Success of a call day by the number of the case's call days since it was last reached.
WITH s AS (
  SELECT DISTINCT ON (policy_call_id) policy_call_id, case_id, created_date AS d,
         coalesce(connected_ind = 'T' AND transfer_ind = 'F' AND collector_comment NOT IN ('VM', 'VM_EC'), FALSE) AS hit
  FROM call_log
  WHERE created_date <= $T AND case_id IS NOT NULL
    AND coalesce(call_type_code NOT IN ('I', 'A'), TRUE) AND coalesce(calc_frequency <> 'F', TRUE)
    AND NOT coalesce(call_type_code IN ('M', 'N') AND (call_uuid IS NULL OR connected_ind = 'T'
                     AND (collector_comment IS NULL OR sip_hangup_cause IS NULL)), FALSE)
    AND NOT coalesce(connected_ind = 'F' AND collector_comment IN ('VM', 'VM_EC', 'DEL_EC', 'NR', 'WP', 'WP_EC', 'CNPTP',
                     'CNPTP_EC', 'PTP', 'PTP_EC', 'LMS', 'LMS_EC'), FALSE)
    AND coalesce(contact_type IN ('S', 'E', 'I', 'O', 'N'), TRUE)),
d AS (SELECT case_id, d, count(*) AS calls, bool_or(hit) AS hit FROM s GROUP BY 1, 2),
n AS (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY d) AS nth FROM d),
v AS (SELECT *, nth - 1 - coalesce(max(CASE WHEN hit THEN nth END) OVER (
        PARTITION BY case_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS vain FROM n)
SELECT CAST(vain AS INTEGER) AS vain_days, count(*) AS call_days, count(DISTINCT case_id) AS cases, CAST(sum(calls) AS BIGINT) AS calls,
       count(*) FILTER (hit) AS successes, count(*) FILTER (hit) / count(*) AS success_rate,
       CASE WHEN count(*) FILTER (hit) > 0 THEN sum(calls) / count(*) FILTER (hit) END AS calls_per_success
FROM v GROUP BY 1
