-- Per date: median, mean, std, count and band of bank leverage from the staged panel.
WITH v AS (
  SELECT CAST(date AS DATE) AS ds, assets / equity AS y
  FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(assets / equity))
SELECT ds, quantile_cont(y, 0.5) AS median, avg(y) AS mean, stddev_samp(y) AS std,
       CAST(count(y) AS BIGINT) AS count,
       quantile_cont(y, 0.5) - stddev_samp(y) AS lower, quantile_cont(y, 0.5) + stddev_samp(y) AS upper
FROM v GROUP BY ds
