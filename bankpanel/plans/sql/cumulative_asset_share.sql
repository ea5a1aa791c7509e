-- Running sum of initial assets, smallest first, over the total.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL),
o AS (
  SELECT rssdid, assets, row_number() OVER (PARTITION BY rssdid ORDER BY d NULLS LAST, assets) AS rn
  FROM c),
b AS (SELECT rssdid, assets AS initial_assets FROM o WHERE rn = 1),
s AS (
  SELECT rssdid, initial_assets,
         sum(CAST(initial_assets AS DECIMAL(38, 6))) OVER (ORDER BY initial_assets, rssdid
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CAST(initial_assets AS DECIMAL(38, 6))) OVER () AS tot
  FROM b)
SELECT rssdid, initial_assets, CAST(cum AS DOUBLE) AS cum_assets,
       CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS cum_share
FROM s
