-- Asset-share quartiles by exact cumulative share, inclusive bounds.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL),
o AS (
  SELECT rssdid, assets, row_number() OVER (PARTITION BY rssdid ORDER BY d NULLS LAST, assets) AS rn
  FROM c),
b AS (SELECT rssdid, assets AS ia FROM o WHERE rn = 1),
s AS (
  SELECT rssdid,
         sum(CAST(ia AS DECIMAL(38, 6))) OVER (ORDER BY ia, rssdid
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CAST(ia AS DECIMAL(38, 6))) OVER () AS tot
  FROM b)
SELECT rssdid,
       CASE WHEN cum <= tot * 0.25 THEN 'Q1_small_vw'
            WHEN cum <= tot * 0.50 THEN 'Q2_vw'
            WHEN cum <= tot * 0.75 THEN 'Q3_vw'
            ELSE 'Q4_large_vw' END AS quartile
FROM s
