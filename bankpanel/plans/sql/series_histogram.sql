-- 100 equal-width bins per dataset, leverage capped at 50; empty bins listed.
WITH v AS (
  SELECT dataset,
         CASE WHEN dataset IN ('bank_leverage', 'holding_leverage') AND y > 50 THEN 50.0 ELSE y END AS y
  FROM bank_series WHERE y IS NOT NULL),
r AS (SELECT dataset, min(y) AS lo, max(y) AS hi FROM v GROUP BY dataset),
w AS (
  SELECT dataset, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
         ((CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END) - (CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END)) / 100 AS w
  FROM r),
b AS (
  SELECT v.dataset, least(greatest(CAST(floor((v.y - w.lo) / w.w) AS INTEGER) + 1, 1), 100) AS bin
  FROM v JOIN w USING (dataset)),
c AS (SELECT dataset, bin, count(*) AS n FROM b GROUP BY dataset, bin),
g AS (SELECT dataset, lo, w, CAST(unnest(range(1, 101)) AS INTEGER) AS bin FROM w)
SELECT g.dataset, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (dataset, bin)
