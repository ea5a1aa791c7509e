-- Holding companies whose consolidated liquidity series has two or more rows, all equal.
WITH t AS (
  SELECT bhcid, CAST(date AS DATE) AS d,
         coalesce(sum(CASE WHEN isnan(cash) THEN NULL ELSE cash END), 0) AS c,
         coalesce(sum(CASE WHEN isnan(assets) THEN NULL ELSE assets END), 0) AS a
  FROM staged_panel WHERE bhcid IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
v AS (
  SELECT bhcid, c / a AS y FROM t
  WHERE a > 1e-10 AND NOT isnan(a) AND c >= 0 AND NOT isnan(c) AND bhcid <> '0' AND isfinite(c / a))
SELECT bhcid, CAST(count(*) AS BIGINT) AS observations, min(y) AS y
FROM v GROUP BY bhcid HAVING count(*) > 1 AND min(y) = max(y)
