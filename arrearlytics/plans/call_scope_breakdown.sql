-- Weekly count of calls per quality-scope class over the last 120 days.
SELECT CAST(isoyear(created_date) AS INTEGER) AS year, CAST(weekofyear(created_date) AS INTEGER) AS week_num,
       CASE WHEN call_type_code IN ('I', 'A') AND case_id IS NULL THEN 'reminder_ivr'
            WHEN call_type_code IN ('I', 'A') THEN 'collection_ivr'
            WHEN case_id IS NULL THEN 'no_case_id'
            WHEN calc_frequency = 'F' THEN 'not_dialled'
            WHEN call_type_code IN ('M', 'N') AND call_uuid IS NULL THEN 'no_call_uuid'
            WHEN call_type_code IN ('M', 'N') AND connected_ind = 'T' AND collector_comment IS NULL THEN 'connected_no_note'
            WHEN call_type_code IN ('M', 'N') AND connected_ind = 'T' AND sip_hangup_cause IS NULL THEN 'connected_no_signal'
            WHEN connected_ind = 'F' AND collector_comment IN ('VM', 'VM_EC', 'DEL_EC', 'NR', 'WP', 'WP_EC', 'CNPTP',
                 'CNPTP_EC', 'PTP', 'PTP_EC', 'LMS', 'LMS_EC') THEN 'note_without_connect'
            WHEN contact_type NOT IN ('S', 'E', 'I', 'O', 'N') THEN 'unexpected_contact'
            ELSE 'in_scope' END AS scope,
       CAST(count(*) AS BIGINT) AS calls
FROM call_log
WHERE created_date >= $T - INTERVAL 120 DAY AND created_date <= $T
GROUP BY 1, 2, 3
