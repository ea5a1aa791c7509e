-- Holding-company leverage: summed assets over summed equity per date.
WITH t AS (
  SELECT bhcid, CAST(date AS DATE) AS d,
         coalesce(sum(CASE WHEN isnan(assets) THEN NULL ELSE assets END), 0) AS a,
         coalesce(sum(CASE WHEN isnan(equity) THEN NULL ELSE equity END), 0) AS e
  FROM staged_panel WHERE bhcid IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT bhcid AS unique_id, d AS ds, a / e AS y
FROM t
WHERE e > 1e-10 AND NOT isnan(e) AND a > 0 AND NOT isnan(a) AND bhcid <> '0' AND isfinite(a / e)
ORDER BY unique_id, ds
