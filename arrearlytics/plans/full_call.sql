-- Weekly call effort per case type and queue rank: sums, ratios of sums, previous observed week and change.
WITH weekly AS (
  SELECT CAST(isoyear(dt) AS INTEGER) AS year, CAST(weekofyear(dt) AS INTEGER) AS weeknum,
         case_type || '-' || rank_type AS case_type,
         CAST(sum(self_full_frequency_case_cnt) AS BIGINT) AS self_full_frequency_case_cnt,
         CAST(sum(noself_full_frequency_case_cnt) AS BIGINT) AS noself_full_frequency_case_cnt,
         CAST(sum(full_frequency_case_cnt) AS BIGINT) AS full_frequency_case_cnt,
         CAST(sum(call_cnt) AS BIGINT) AS call_cnt,
         CAST(sum(self_call_cnt) AS BIGINT) AS self_call_cnt,
         CAST(sum(noself_call_cnt) AS BIGINT) AS noself_call_cnt,
         CAST(sum(call_case_cnt) AS BIGINT) AS call_case_cnt,
         CAST(sum(self_call_rengong_novm_connected_cnt) AS BIGINT) AS self_call_rengong_novm_connected_cnt,
         CAST(sum(self_nohusun_call_cnt) AS BIGINT) AS self_nohusun_call_cnt,
         CAST(sum(case_call_rengong_novm_connected_cnt) AS BIGINT) AS case_call_rengong_novm_connected_cnt,
         CAST(sum(case_nohusun_call_cnt) AS BIGINT) AS case_nohusun_call_cnt,
         CAST(sum(noself_call_rengong_novm_connected_cnt) AS BIGINT) AS noself_call_rengong_novm_connected_cnt,
         CAST(sum(noself_nohusun_call_cnt) AS BIGINT) AS noself_nohusun_call_cnt,
         CAST(sum(connected_case_cnt) AS BIGINT) AS connected_case_cnt,
         CAST(sum(self_call_connected_novm_duration) AS BIGINT) AS self_call_connected_novm_duration,
         CAST(sum(noself_call_connected_novm_duration) AS BIGINT) AS noself_call_connected_novm_duration,
         CAST(sum(call_connected_novm_duration) AS BIGINT) AS call_connected_novm_duration
  FROM call_productivity
  WHERE dt >= $T - INTERVAL 100 DAY AND dt <= $T
    AND is_red_day = '0' AND rank_type IS NOT NULL AND rank_type <> 'other'
    AND collector_type IN ('EM', 'BPO', 'AP') AND is_completed_t0 = 'unsettled'
  GROUP BY 1, 2, 3
), rated AS (
  SELECT *,
         CASE WHEN call_case_cnt <> 0 THEN CAST(self_full_frequency_case_cnt AS DOUBLE) / call_case_cnt END AS self_full_rate,
         CASE WHEN call_case_cnt <> 0 THEN CAST(noself_full_frequency_case_cnt AS DOUBLE) / call_case_cnt END AS contact_full_rate,
         CASE WHEN call_case_cnt <> 0 THEN CAST(full_frequency_case_cnt AS DOUBLE) / call_case_cnt END AS total_full_rate,
         CASE WHEN call_case_cnt <> 0 THEN CAST(self_call_cnt AS DOUBLE) / call_case_cnt END AS avg_self_call_cnt_per_case,
         CASE WHEN call_case_cnt <> 0 THEN CAST(noself_call_cnt AS DOUBLE) / call_case_cnt END AS avg_noself_call_cnt_per_case,
         CASE WHEN call_case_cnt <> 0 THEN CAST(call_cnt AS DOUBLE) / call_case_cnt END AS avg_call_cnt_per_case,
         CASE WHEN self_nohusun_call_cnt <> 0 THEN CAST(self_call_rengong_novm_connected_cnt AS DOUBLE) / self_nohusun_call_cnt END AS eff_self_con_rate,
         CASE WHEN noself_nohusun_call_cnt <> 0 THEN CAST(noself_call_rengong_novm_connected_cnt AS DOUBLE) / noself_nohusun_call_cnt END AS eff_cont_con_rate,
         CASE WHEN case_nohusun_call_cnt <> 0 THEN CAST(case_call_rengong_novm_connected_cnt AS DOUBLE) / case_nohusun_call_cnt END AS eff_con_rate,
         CASE WHEN connected_case_cnt <> 0 THEN CAST(self_call_connected_novm_duration AS DOUBLE) / connected_case_cnt END AS avg_self_dur_per_case,
         CASE WHEN connected_case_cnt <> 0 THEN CAST(noself_call_connected_novm_duration AS DOUBLE) / connected_case_cnt END AS avg_noself_dur_per_case,
         CASE WHEN connected_case_cnt <> 0 THEN CAST(call_connected_novm_duration AS DOUBLE) / connected_case_cnt END AS avg_dur_per_case
  FROM weekly
)
SELECT year, weeknum, case_type,
       self_full_frequency_case_cnt, noself_full_frequency_case_cnt, full_frequency_case_cnt, call_cnt, self_call_cnt, noself_call_cnt, call_case_cnt, self_call_rengong_novm_connected_cnt, self_nohusun_call_cnt, case_call_rengong_novm_connected_cnt, case_nohusun_call_cnt, noself_call_rengong_novm_connected_cnt, noself_nohusun_call_cnt,
       self_full_rate, lag(self_full_rate) OVER w AS lag_self_full_rate, self_full_rate - lag(self_full_rate) OVER w AS self_full_rate_dif,
       contact_full_rate, lag(contact_full_rate) OVER w AS lag_contact_full_rate, contact_full_rate - lag(contact_full_rate) OVER w AS contact_full_rate_dif,
       total_full_rate, lag(total_full_rate) OVER w AS lag_total_full_rate, total_full_rate - lag(total_full_rate) OVER w AS total_full_rate_dif,
       avg_self_call_cnt_per_case, lag(avg_self_call_cnt_per_case) OVER w AS lag_avg_self_call_cnt_per_case, avg_self_call_cnt_per_case - lag(avg_self_call_cnt_per_case) OVER w AS avg_self_call_cnt_per_case_dif,
       avg_noself_call_cnt_per_case, lag(avg_noself_call_cnt_per_case) OVER w AS lag_avg_noself_call_cnt_per_case, avg_noself_call_cnt_per_case - lag(avg_noself_call_cnt_per_case) OVER w AS avg_noself_call_cnt_per_case_dif,
       avg_call_cnt_per_case, lag(avg_call_cnt_per_case) OVER w AS lag_avg_call_cnt_per_case, avg_call_cnt_per_case - lag(avg_call_cnt_per_case) OVER w AS avg_call_cnt_per_case_dif,
       eff_self_con_rate, lag(eff_self_con_rate) OVER w AS lag_eff_self_con_rate, eff_self_con_rate - lag(eff_self_con_rate) OVER w AS eff_self_con_rate_dif,
       eff_cont_con_rate, lag(eff_cont_con_rate) OVER w AS lag_eff_cont_con_rate, eff_cont_con_rate - lag(eff_cont_con_rate) OVER w AS eff_cont_con_rate_dif,
       eff_con_rate, lag(eff_con_rate) OVER w AS lag_eff_con_rate, eff_con_rate - lag(eff_con_rate) OVER w AS eff_con_rate_dif,
       avg_self_dur_per_case, lag(avg_self_dur_per_case) OVER w AS lag_avg_self_dur_per_case, avg_self_dur_per_case - lag(avg_self_dur_per_case) OVER w AS avg_self_dur_per_case_dif,
       avg_noself_dur_per_case, lag(avg_noself_dur_per_case) OVER w AS lag_avg_noself_dur_per_case, avg_noself_dur_per_case - lag(avg_noself_dur_per_case) OVER w AS avg_noself_dur_per_case_dif,
       avg_dur_per_case, lag(avg_dur_per_case) OVER w AS lag_avg_dur_per_case, avg_dur_per_case - lag(avg_dur_per_case) OVER w AS avg_dur_per_case_dif
FROM rated
WINDOW w AS (PARTITION BY case_type ORDER BY year, weeknum)
