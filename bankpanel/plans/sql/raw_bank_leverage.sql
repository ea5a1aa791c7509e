-- Bank leverage straight from raw filings.
WITH s AS (
  SELECT CAST(nullif(rssdid, 99999) AS VARCHAR) AS rssdid,
         CAST(strptime(CAST(nullif(TRY_CAST(trunc(date) AS BIGINT), 99999) AS VARCHAR), '%Y%m%d') AS DATE) AS d,
         CASE WHEN isnan(assets) THEN NULL ELSE assets END AS assets,
         CASE WHEN isnan(equity) THEN NULL ELSE equity END AS equity
  FROM bank_filings)
SELECT rssdid AS unique_id, d AS ds, assets / equity AS y
FROM s
WHERE equity > 1e-10 AND assets > 0 AND rssdid IS NOT NULL AND d IS NOT NULL AND isfinite(assets / equity)
ORDER BY unique_id, ds
