-- Per date: median, mean, std, count and band of bank liquidity (constant series removed).
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS ds, cash / assets AS y
  FROM staged_panel
  WHERE assets > 1e-10 AND NOT isnan(assets) AND cash >= 0 AND NOT isnan(cash)
    AND rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(cash / assets)),
k AS (SELECT rssdid FROM c GROUP BY rssdid HAVING count(*) > 1 AND min(y) = max(y)),
v AS (SELECT ds, y FROM c WHERE rssdid NOT IN (SELECT rssdid FROM k))
SELECT ds, quantile_cont(y, 0.5) AS median, avg(y) AS mean, stddev_samp(y) AS std,
       CAST(count(y) AS BIGINT) AS count,
       quantile_cont(y, 0.5) - stddev_samp(y) AS lower, quantile_cont(y, 0.5) + stddev_samp(y) AS upper
FROM v GROUP BY ds
