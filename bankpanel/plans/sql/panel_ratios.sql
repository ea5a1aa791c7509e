-- Leverage and liquidity of every filing, NULL where the guards reject the row.
SELECT rssdid, bhcid, CAST(date AS DATE) AS date,
       CASE WHEN equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
                 AND isfinite(assets / equity) THEN assets / equity END AS leverage,
       CASE WHEN assets > 1e-10 AND NOT isnan(assets) AND cash >= 0 AND NOT isnan(cash)
                 AND isfinite(cash / assets) THEN cash / assets END AS liquidity
FROM staged_panel
