-- Billing dates missing from the billing mart between its first and last date.
WITH m AS (SELECT billing_date FROM $m0_billing),
b AS (SELECT min(billing_date) AS lo, max(billing_date) AS hi FROM m)
SELECT CAST(d AS DATE) AS missing_date
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS s(d)
WHERE b.lo IS NOT NULL AND CAST(d AS DATE) NOT IN (SELECT billing_date FROM m)
