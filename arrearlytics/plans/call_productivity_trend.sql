-- Five latest weeks of the twelve call-effort ratios for types active in the
-- latest week; rates in percent, changes from the mart (0 when missing).
WITH f AS (SELECT * FROM $full_call),
wk AS (SELECT year, weeknum, row_number() OVER (ORDER BY year DESC, weeknum DESC) AS rn
       FROM (SELECT DISTINCT year, weeknum FROM f) ORDER BY year DESC, weeknum DESC LIMIT 5),
r AS (SELECT f.*, wk.rn FROM f JOIN wk USING (year, weeknum)
      WHERE f.case_type IN (SELECT case_type FROM f JOIN wk USING (year, weeknum) WHERE wk.rn = 1)),
u AS (
  SELECT year, weeknum, case_type, rn, 'self_full_rate' AS metric, self_full_rate * 100 AS value, self_full_rate_dif * 100 AS dif FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'contact_full_rate', contact_full_rate * 100, contact_full_rate_dif * 100 FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'total_full_rate', total_full_rate * 100, total_full_rate_dif * 100 FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'avg_self_call_cnt_per_case', avg_self_call_cnt_per_case, avg_self_call_cnt_per_case_dif FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'avg_noself_call_cnt_per_case', avg_noself_call_cnt_per_case, avg_noself_call_cnt_per_case_dif FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'avg_call_cnt_per_case', avg_call_cnt_per_case, avg_call_cnt_per_case_dif FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'eff_self_con_rate', eff_self_con_rate * 100, eff_self_con_rate_dif * 100 FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'eff_cont_con_rate', eff_cont_con_rate * 100, eff_cont_con_rate_dif * 100 FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'eff_con_rate', eff_con_rate * 100, eff_con_rate_dif * 100 FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'avg_self_dur_per_case', avg_self_dur_per_case, avg_self_dur_per_case_dif FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'avg_noself_dur_per_case', avg_noself_dur_per_case, avg_noself_dur_per_case_dif FROM r
  UNION ALL SELECT year, weeknum, case_type, rn, 'avg_dur_per_case', avg_dur_per_case, avg_dur_per_case_dif FROM r)
SELECT year, weeknum, case_type, metric, value, coalesce(dif, 0.0) AS dif, rn <= 3 AS recent FROM u
