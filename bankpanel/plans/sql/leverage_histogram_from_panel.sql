-- 100 equal-width bins of bank leverage capped at 50, from the staged panel.
WITH v0 AS (
  SELECT CAST(date AS DATE) AS ds, assets / equity AS y
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(assets / equity)),
v AS (SELECT CASE WHEN y > 50 THEN 50.0 ELSE y END AS y FROM v0),
r AS (SELECT min(y) AS lo, max(y) AS hi FROM v),
w AS (
  SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
         ((CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END) - (CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END)) / 100 AS w
  FROM r),
b AS (SELECT least(greatest(CAST(floor((v.y - w.lo) / w.w) AS INTEGER) + 1, 1), 100) AS bin FROM v, w),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT lo, w, CAST(unnest(range(1, 101)) AS INTEGER) AS bin FROM w)
SELECT g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (bin)
