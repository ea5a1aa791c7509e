-- Bank leverage: assets over equity per valid filing.
SELECT rssdid AS unique_id, CAST(date AS DATE) AS ds, assets / equity AS y
FROM staged_panel
WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
  AND rssdid IS NOT NULL AND date IS NOT NULL AND isfinite(assets / equity)
ORDER BY unique_id, ds
