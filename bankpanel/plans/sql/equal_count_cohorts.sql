-- Equal-count quartiles: bucket max(1, ceil(4 (r - 1) / (n - 1))), 1 for a single bank.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL),
o AS (
  SELECT rssdid, assets, row_number() OVER (PARTITION BY rssdid ORDER BY d NULLS LAST, assets) AS rn
  FROM c),
b AS (SELECT rssdid, assets AS ia FROM o WHERE rn = 1),
r AS (SELECT rssdid, row_number() OVER (ORDER BY ia, rssdid) AS rk, count(*) OVER () AS n FROM b)
SELECT rssdid,
       list_extract(['Q1_small_ew', 'Q2_ew', 'Q3_ew', 'Q4_large_ew'],
                    CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (rk - 1) + n - 2) // (n - 1)) END) AS quartile
FROM r
