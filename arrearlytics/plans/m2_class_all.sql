-- Daily M2 principal, all cases: sums per (month, day, case type).
SELECT p_month, CAST(day(p_date) AS INTEGER) AS day, case_type,
       CAST(sum(assigned_principal) AS DECIMAL(28,2)) AS assigned_principal,
       CAST(sum(overdue_added_principal) AS DECIMAL(28,2)) AS overdue_added_principal,
       CAST(sum(repaid_principal) AS DECIMAL(28,2)) AS repaid_principal
FROM stage_ledger
WHERE p_month BETWEEN strftime($T - INTERVAL 90 DAY, '%Y-%m') AND strftime($T - INTERVAL 1 DAY, '%Y-%m')
  AND p_date <= $T
  AND case_type = 'M2'
GROUP BY 1, 2, 3
