-- M1 month-to-date placements and repayments from the snapshot of T-1, unaggregated.
SELECT assigned_month, month_day, case_type, assigned_principal, assigned_case_cnt,
       repaid_principal, repaid_case_cnt
FROM m1_snapshot
WHERE dt = strftime($T - INTERVAL 1 DAY, '%Y%m%d')
  AND assigned_month BETWEEN strftime($T - INTERVAL 90 DAY, '%Y-%m') AND strftime($T - INTERVAL 1 DAY, '%Y-%m')
  AND case_type IN ('new', 'old')
