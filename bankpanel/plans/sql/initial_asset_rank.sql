-- Banks ranked by initial assets, ties by id as text.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL),
o AS (
  SELECT rssdid, assets, row_number() OVER (PARTITION BY rssdid ORDER BY d NULLS LAST, assets) AS rn
  FROM c),
b AS (SELECT rssdid, assets AS initial_assets FROM o WHERE rn = 1)
SELECT rssdid, initial_assets,
       CAST(row_number() OVER (ORDER BY initial_assets, rssdid) AS BIGINT) AS rank
FROM b
