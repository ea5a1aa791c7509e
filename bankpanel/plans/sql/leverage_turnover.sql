-- Banks whose size quartile differs between their first and latest year.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, year(date) AS y, assets FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL AND date IS NOT NULL),
o AS (SELECT rssdid, y, assets, row_number() OVER (PARTITION BY rssdid, y ORDER BY d, assets) AS rn FROM c),
r AS (
  SELECT rssdid, y, row_number() OVER (PARTITION BY y ORDER BY assets, rssdid) AS rk, count(*) OVER (PARTITION BY y) AS n,
         sum(CAST(assets AS DECIMAL(38, 6))) OVER (PARTITION BY y ORDER BY assets, rssdid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CAST(assets AS DECIMAL(38, 6))) OVER (PARTITION BY y) AS tot
  FROM o WHERE rn = 1),
l AS (
  SELECT rssdid, y, CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (rk - 1) + n - 2) // (n - 1)) END AS ew,
         CASE WHEN cum <= tot * 0.25 THEN 1 WHEN cum <= tot * 0.50 THEN 2 WHEN cum <= tot * 0.75 THEN 3 ELSE 4 END AS vw
  FROM r),
b AS (SELECT rssdid, arg_min(ew, y) <> arg_max(ew, y) AS ew, arg_min(vw, y) <> arg_max(vw, y) AS vw FROM l GROUP BY rssdid),
t AS (
  SELECT 'ew' AS scheme, count(*) AS banks, count(*) FILTER (WHERE ew) AS changed FROM b
  UNION ALL SELECT 'vw', count(*), count(*) FILTER (WHERE vw) FROM b)
SELECT scheme, banks, changed, changed / banks AS share FROM t WHERE banks > 0
