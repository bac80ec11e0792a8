-- Overdue rates of the latest billing month to date against the previous
-- calendar month to the same day, and their changes in points.
WITH m AS (SELECT * FROM $m0_billing),
a AS (SELECT max(billing_date) AS anchor FROM m),
s AS (
  SELECT a.anchor,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) THEN coalesce(m.c_billing_principal_pastdue_1d, 0) ELSE 0 END) AS pd1_c,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) THEN coalesce(m.billing_principal, 0) ELSE 0 END) AS prin_c,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) THEN coalesce(m.c_billing_instalment_cnt_pastdue_1d, 0) ELSE 0 END) AS cnt1_c,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) THEN coalesce(m.billing_instalment_cnt, 0) ELSE 0 END) AS cnt_c,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) - INTERVAL 1 MONTH THEN coalesce(m.c_billing_principal_pastdue_1d, 0) ELSE 0 END) AS pd1_p,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) - INTERVAL 1 MONTH THEN coalesce(m.billing_principal, 0) ELSE 0 END) AS prin_p,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) - INTERVAL 1 MONTH THEN coalesce(m.c_billing_instalment_cnt_pastdue_1d, 0) ELSE 0 END) AS cnt1_p,
    sum(CASE WHEN date_trunc('month', m.billing_date) = date_trunc('month', a.anchor) - INTERVAL 1 MONTH THEN coalesce(m.billing_instalment_cnt, 0) ELSE 0 END) AS cnt_p
  FROM a JOIN m ON day(m.billing_date) <= day(a.anchor)
  GROUP BY a.anchor),
r AS (
  SELECT strftime(anchor, '%Y-%m') AS cur, strftime(date_trunc('month', anchor) - INTERVAL 1 MONTH, '%Y-%m') AS prev,
    CASE WHEN prin_c > 0 THEN 100.0 * CAST(pd1_c AS DOUBLE) / CAST(prin_c AS DOUBLE) ELSE 0.0 END AS prin_cur,
    CASE WHEN prin_p > 0 THEN 100.0 * CAST(pd1_p AS DOUBLE) / CAST(prin_p AS DOUBLE) ELSE 0.0 END AS prin_prev,
    CASE WHEN cnt_c > 0 THEN 100.0 * cnt1_c / cnt_c ELSE 0.0 END AS cnt_cur,
    CASE WHEN cnt_p > 0 THEN 100.0 * cnt1_p / cnt_p ELSE 0.0 END AS cnt_prev
  FROM s)
SELECT 'rate_prin_od' AS kpi, prin_cur AS value, cur AS period, CAST(NULL AS VARCHAR) AS previous_period FROM r
UNION ALL SELECT 'rate_prin_od_dif', prin_cur - prin_prev, cur, prev FROM r
UNION ALL SELECT 'rate_cnt_od', cnt_cur, cur, NULL FROM r
UNION ALL SELECT 'rate_cnt_od_dif', cnt_cur - cnt_prev, cur, prev FROM r
