-- Banks per quartile; equal-count lists all four labels, asset-share only those with banks.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets, assets / equity AS lev
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL),
o AS (
  SELECT rssdid, assets, row_number() OVER (PARTITION BY rssdid ORDER BY d NULLS LAST, assets) AS rn
  FROM c),
b AS (SELECT rssdid, assets AS ia FROM o WHERE rn = 1),
r AS (
  SELECT rssdid, row_number() OVER (ORDER BY ia, rssdid) AS rk, count(*) OVER () AS n,
         sum(CAST(ia AS DECIMAL(38, 6))) OVER (ORDER BY ia, rssdid
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CAST(ia AS DECIMAL(38, 6))) OVER () AS tot
  FROM b),
l AS (
  SELECT rssdid,
         list_extract(['Q1_small_ew', 'Q2_ew', 'Q3_ew', 'Q4_large_ew'],
                      CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (rk - 1) + n - 2) // (n - 1)) END) AS ew,
         CASE WHEN cum <= tot * 0.25 THEN 'Q1_small_vw'
              WHEN cum <= tot * 0.50 THEN 'Q2_vw'
              WHEN cum <= tot * 0.75 THEN 'Q3_vw'
              ELSE 'Q4_large_vw' END AS vw
  FROM r)
, ew AS (
  SELECT 'ew' AS scheme, v.label AS quartile, CAST(v.pos AS INTEGER) AS position,
         CAST(count(l.rssdid) AS BIGINT) AS banks
  FROM (VALUES ('Q1_small_ew', 1), ('Q2_ew', 2), ('Q3_ew', 3), ('Q4_large_ew', 4)) AS v(label, pos)
  LEFT JOIN l ON l.ew = v.label
  GROUP BY 1, 2, 3),
vw AS (
  SELECT 'vw' AS scheme, v.label AS quartile, CAST(v.pos AS INTEGER) AS position,
         CAST(count(l.rssdid) AS BIGINT) AS banks
  FROM (VALUES ('Q1_small_vw', 1), ('Q2_vw', 2), ('Q3_vw', 3), ('Q4_large_vw', 4)) AS v(label, pos)
  JOIN l ON l.vw = v.label
  GROUP BY 1, 2, 3)
SELECT * FROM ew UNION ALL SELECT * FROM vw
