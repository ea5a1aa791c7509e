-- Banks whose cleaned liquidity series has two or more rows, all equal.
WITH c AS (
  SELECT rssdid, cash / assets AS y
  FROM staged_panel
  WHERE assets > 1e-10 AND NOT isnan(assets) AND cash >= 0 AND NOT isnan(cash)
    AND rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(cash / assets))
SELECT rssdid, CAST(count(*) AS BIGINT) AS observations, min(y) AS y
FROM c GROUP BY rssdid HAVING count(*) > 1 AND min(y) = max(y)
