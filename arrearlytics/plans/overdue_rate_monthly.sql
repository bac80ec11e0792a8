-- Monthly one-day overdue rates over the same period to date (days up to day(T-1)).
WITH d AS (SELECT * FROM $m0_billing
           WHERE billing_date <= $T - INTERVAL 1 DAY AND day(billing_date) <= day($T - INTERVAL 1 DAY)),
g AS (
  SELECT strftime(billing_date, '%Y-%m') AS month,
         CAST(sum(coalesce(billing_principal, 0)) AS DECIMAL(28,2)) AS billing_principal,
         CAST(sum(coalesce(billing_instalment_cnt, 0)) AS BIGINT) AS billing_instalment_cnt,
         CAST(sum(coalesce(c_billing_principal_pastdue_1d, 0)) AS DECIMAL(28,2)) AS pd1,
         CAST(sum(coalesce(c_billing_instalment_cnt_pastdue_1d, 0)) AS BIGINT) AS cnt_pd1
  FROM d GROUP BY 1)
SELECT month, billing_principal, billing_instalment_cnt, pd1, cnt_pd1,
       CASE WHEN billing_principal > 0 THEN 100.0 * CAST(pd1 AS DOUBLE) / CAST(billing_principal AS DOUBLE) ELSE 0.0 END
         AS overdue_rate_prin_pct,
       CASE WHEN billing_instalment_cnt > 0 THEN 100.0 * cnt_pd1 / billing_instalment_cnt ELSE 0.0 END
         AS overdue_rate_cnt_pct
FROM g
