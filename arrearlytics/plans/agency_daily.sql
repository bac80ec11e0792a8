-- Daily agency repayments and placements for the month of T-1 and the month before.
SELECT mth, CAST(day(date) AS INTEGER) AS dt, case_type, collector_ins,
       CAST(sum(repaid_principal) AS DECIMAL(28,2)) AS repaid_principal,
       CAST(sum(mtd_daily_assign_amt) AS DECIMAL(28,2)) AS mtd_daily_assign_amt
FROM agency_ledger
WHERE mth IN (strftime($T - INTERVAL 1 DAY, '%Y%m'),
              strftime(date_trunc('month', $T - INTERVAL 1 DAY) - INTERVAL 1 MONTH, '%Y%m'))
  AND date <= $T
GROUP BY 1, 2, 3, 4
