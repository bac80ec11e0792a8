-- Weekly call count and connect rate per call type over in-scope calls of the last 120 days.
WITH recent AS (
  SELECT *,
         CASE WHEN call_type_code IN ('I', 'A') THEN 'ivr_rule'
              WHEN case_id IS NULL THEN 'no_case_id'
              WHEN calc_frequency = 'F' THEN 'not_dialled'
              WHEN call_type_code IN ('M', 'N') AND call_uuid IS NULL THEN 'no_call_uuid'
              WHEN call_type_code IN ('M', 'N') AND connected_ind = 'T' AND collector_comment IS NULL THEN 'connected_no_note'
              WHEN call_type_code IN ('M', 'N') AND connected_ind = 'T' AND sip_hangup_cause IS NULL THEN 'connected_no_signal'
              WHEN connected_ind = 'F' AND collector_comment IN ('VM', 'VM_EC', 'DEL_EC', 'NR', 'WP', 'WP_EC', 'CNPTP',
                   'CNPTP_EC', 'PTP', 'PTP_EC', 'LMS', 'LMS_EC') THEN 'note_without_connect'
              WHEN contact_type NOT IN ('S', 'E', 'I', 'O', 'N') THEN 'unexpected_contact'
              ELSE 'in_scope' END AS scope
  FROM call_log
  WHERE created_date >= $T - INTERVAL 120 DAY AND created_date <= $T
)
SELECT CAST(isoyear(created_date) AS INTEGER) AS year, CAST(weekofyear(created_date) AS INTEGER) AS week_num,
       CASE WHEN call_type_code IN ('E', 'P') THEN 'predictive' WHEN call_type_code = 'I' THEN 'ivr'
            WHEN call_type_code = 'M' THEN 'multi_dial' WHEN call_type_code = 'N' THEN 'manual_dial'
            ELSE 'other' END AS call_type,
       CASE WHEN count(policy_call_id) > 0 THEN
         CAST(count(CASE WHEN connected_ind = 'T' AND transfer_ind = 'F' AND collector_comment IS NOT NULL
                          AND collector_comment NOT IN ('VM', 'VM_EC') THEN policy_call_id END) AS DOUBLE)
         / count(policy_call_id) END AS connect_rate,
       CAST(count(policy_call_id) AS BIGINT) AS call_cnt
FROM recent
WHERE scope = 'in_scope'
GROUP BY 1, 2, 3
