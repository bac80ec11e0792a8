-- Cumulative M2 recovery per month, by day.
WITH d AS (SELECT * FROM $m2_class_all),
r AS (
  SELECT p_month, day,
         sum(coalesce(assigned_principal, 0) + coalesce(overdue_added_principal, 0))
           OVER (PARTITION BY p_month ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b,
         sum(coalesce(repaid_principal, 0))
           OVER (PARTITION BY p_month ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM d)
SELECT p_month, day, CAST(b AS DECIMAL(28,2)) AS cum_base, CAST(p AS DECIMAL(28,2)) AS cum_repaid,
       CASE WHEN b > 0 THEN 100.0 * CAST(p AS DOUBLE) / CAST(b AS DOUBLE) ELSE 0.0 END AS recovery_rate_pct
FROM r
