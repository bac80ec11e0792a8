-- The day after the latest billing date whose one-day overdue principal sums above zero.
SELECT CAST(max(billing_date) + INTERVAL 1 DAY AS DATE) AS as_of
FROM (SELECT billing_date, sum(c_billing_principal_pastdue_1d) AS pd1 FROM billing_cohorts GROUP BY 1)
WHERE pd1 > 0
