-- Mix and rate effects of products and user segments on the change of the one-day overdue rate.
WITH b AS (
  SELECT product_code AS p, c_billing_user_overdue_ind AS i, billing_date AS d,
         CAST(coalesce(billing_principal, 0) AS DOUBLE) AS prin, CAST(coalesce(c_billing_principal_pastdue_1d, 0) AS DOUBLE) AS od
  FROM billing_cohorts
  WHERE billing_date >= greatest(DATE '2025-01-01', CAST($T - INTERVAL 360 DAY AS DATE)) AND billing_date <= $T - INTERVAL 1 DAY),
a AS (SELECT max(d) AS anchor FROM b),
r AS (SELECT b.*, date_trunc('month', d) = date_trunc('month', anchor) AS cur FROM b, a
      WHERE day(d) <= day(anchor) AND date_trunc('month', d) >= date_trunc('month', anchor) - INTERVAL 1 MONTH),
s AS (SELECT p, i, coalesce(sum(prin) FILTER (cur), 0) AS cb, coalesce(sum(od) FILTER (cur), 0) AS co,
             coalesce(sum(prin) FILTER (NOT cur), 0) AS pb, coalesce(sum(od) FILTER (NOT cur), 0) AS po FROM r GROUP BY 1, 2),
t AS (SELECT nullif(sum(cb), 0) AS cb, nullif(sum(pb), 0) AS pb, sum(po) / nullif(sum(pb), 0) AS before FROM s),
x AS (SELECT p, i, s.pb / t.pb AS ps, s.cb / t.cb AS cs, po / nullif(s.pb, 0) AS pr, co / nullif(s.cb, 0) AS cr, before FROM s, t)
SELECT p AS product_code, i AS c_billing_user_overdue_ind, 100 * ps AS prev_share_pct, 100 * cs AS cur_share_pct,
       100 * pr AS prev_rate_pct, 100 * cr AS cur_rate_pct,
       CASE WHEN ps + cs IS NOT NULL THEN coalesce(100 * (cs - ps) * (coalesce(pr, cr) - before), 0) END AS mix_effect_pp,
       CASE WHEN ps + cs IS NOT NULL THEN coalesce(100 * cs * (coalesce(cr, pr) - coalesce(pr, cr)), 0) END AS rate_effect_pp
FROM x
