-- Each bank's assets at its earliest clean filing (NULL dates last, then smallest assets).
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL),
o AS (
  SELECT rssdid, d, assets,
         row_number() OVER (PARTITION BY rssdid ORDER BY d NULLS LAST, assets) AS rn
  FROM c)
SELECT rssdid, d AS first_date, assets AS initial_assets FROM o WHERE rn = 1
