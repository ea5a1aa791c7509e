-- Mean leverage per date and equal-count quartile, four rows per date.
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
  FROM r),
j AS (SELECT c.d, c.lev, l.ew FROM c JOIN l USING (rssdid) WHERE c.d IS NOT NULL),
g AS (SELECT d, label FROM (SELECT DISTINCT d FROM j) AS dates,
      (VALUES ('Q1_small_ew'), ('Q2_ew'), ('Q3_ew'), ('Q4_large_ew')) AS v(label))
SELECT g.label AS unique_id, g.d AS ds, avg(j.lev) AS y
FROM g LEFT JOIN j ON g.d = j.d AND g.label = j.ew
GROUP BY 1, 2
ORDER BY unique_id, ds
