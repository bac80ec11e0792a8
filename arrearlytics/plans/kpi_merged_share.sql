-- Merged-order share of the latest month, the month before (or itself) and the change.
WITH m AS (SELECT * FROM $merged_order_share),
e AS (SELECT month, ind1_share_pct, row_number() OVER (ORDER BY month DESC) AS rn FROM m),
s AS (SELECT max(CASE WHEN rn = 1 THEN ind1_share_pct END) AS cur, max(CASE WHEN rn = 1 THEN month END) AS cm,
             coalesce(max(CASE WHEN rn = 2 THEN ind1_share_pct END), max(CASE WHEN rn = 1 THEN ind1_share_pct END)) AS prev,
             coalesce(max(CASE WHEN rn = 2 THEN month END), max(CASE WHEN rn = 1 THEN month END)) AS pm
      FROM e)
SELECT 'mth_ind1_ratio' AS kpi, cur AS value, cm AS period, CAST(NULL AS VARCHAR) AS previous_period FROM s
UNION ALL SELECT 'mth1_ind1_ratio', prev, pm, NULL FROM s
UNION ALL SELECT 'mth_ind1_ratio_dif', cur - prev, cm, pm FROM s
