-- Share of monthly one-day overdue principal from merged-order users, same period to date.
WITH d AS (SELECT * FROM $m0_billing_grouped
           WHERE billing_date <= $T - INTERVAL 1 DAY AND day(billing_date) <= day($T - INTERVAL 1 DAY)),
g AS (
  SELECT strftime(billing_date, '%Y-%m') AS month,
         CAST(sum(CASE WHEN c_billing_user_overdue_ind = 0 THEN coalesce(c_billing_principal_pastdue_1d, 0) ELSE 0 END)
              AS DECIMAL(28,2)) AS pd1_ind0,
         CAST(sum(CASE WHEN c_billing_user_overdue_ind = 1 THEN coalesce(c_billing_principal_pastdue_1d, 0) ELSE 0 END)
              AS DECIMAL(28,2)) AS pd1_ind1
  FROM d GROUP BY 1)
SELECT month, pd1_ind0, pd1_ind1,
       CASE WHEN pd1_ind0 + pd1_ind1 > 0
            THEN 100.0 * CAST(pd1_ind1 AS DOUBLE) / CAST(pd1_ind0 + pd1_ind1 AS DOUBLE) ELSE 0.0 END AS ind1_share_pct
FROM g
