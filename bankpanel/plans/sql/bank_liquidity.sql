-- Bank cash liquidity without constant series.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, cash / assets AS y
  FROM staged_panel
  WHERE assets > 1e-10 AND NOT isnan(assets) AND cash >= 0 AND NOT isnan(cash)
    AND rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(cash / assets)),
k AS (SELECT rssdid FROM c GROUP BY rssdid HAVING count(*) > 1 AND min(y) = max(y))
SELECT rssdid AS unique_id, d AS ds, y FROM c
WHERE rssdid NOT IN (SELECT rssdid FROM k)
ORDER BY unique_id, ds
