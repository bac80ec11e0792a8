-- Month-to-date M1 recovery per day for new, old and overall (settled rows only).
WITH d AS (SELECT * FROM $m1_assignment_repayment WHERE repaid_principal IS NOT NULL),
s AS (
  SELECT assigned_month, month_day, case_type AS segment, assigned_principal, repaid_principal FROM d
  UNION ALL
  SELECT assigned_month, month_day, 'overall', assigned_principal, repaid_principal FROM d),
g AS (
  SELECT assigned_month, month_day, segment,
         CAST(sum(assigned_principal) AS DECIMAL(28,2)) AS assigned_principal,
         CAST(sum(repaid_principal) AS DECIMAL(28,2)) AS repaid_principal
  FROM s GROUP BY 1, 2, 3)
SELECT assigned_month, month_day, segment, assigned_principal, repaid_principal,
       CASE WHEN assigned_principal > 0
            THEN 100.0 * CAST(repaid_principal AS DOUBLE) / CAST(assigned_principal AS DOUBLE) END AS recovery_rate_pct
FROM g
