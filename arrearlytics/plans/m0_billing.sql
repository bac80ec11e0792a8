-- Billing cohorts per billing date over the last 360 days (not before 2025-01-01).
SELECT billing_date,
       CAST(sum(billing_instalment_cnt) AS BIGINT) AS billing_instalment_cnt,
       CAST(sum(c_billing_instalment_cnt_pastdue_1d) AS BIGINT) AS c_billing_instalment_cnt_pastdue_1d,
       CAST(sum(billing_principal) AS DECIMAL(28,2)) AS billing_principal,
       CAST(sum(c_billing_principal_pastdue_1d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_1d,
       CAST(sum(c_billing_principal_pastdue_2d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_2d,
       CAST(sum(c_billing_principal_pastdue_4d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_4d,
       CAST(sum(c_billing_principal_pastdue_6d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_6d,
       CAST(sum(c_billing_principal_pastdue_8d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_8d,
       CAST(sum(c_billing_principal_pastdue_9d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_9d,
       CAST(sum(c_billing_principal_pastdue_11d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_11d,
       CAST(sum(c_billing_principal_pastdue_13d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_13d,
       CAST(sum(c_billing_principal_pastdue_16d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_16d,
       CAST(sum(c_billing_principal_pastdue_31d) AS DECIMAL(28,2)) AS c_billing_principal_pastdue_31d
FROM billing_cohorts
WHERE billing_date >= greatest(DATE '2025-01-01', CAST($T - INTERVAL 360 DAY AS DATE))
  AND billing_date <= $T - INTERVAL 1 DAY
GROUP BY billing_date
