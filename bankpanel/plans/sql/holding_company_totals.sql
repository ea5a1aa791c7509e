-- Holding-company totals per date from unfiltered filings, placeholder included.
SELECT bhcid, CAST(date AS DATE) AS date,
       coalesce(sum(CASE WHEN isnan(assets) THEN NULL ELSE assets END), 0) AS assets,
       coalesce(sum(CASE WHEN isnan(equity) THEN NULL ELSE equity END), 0) AS equity,
       coalesce(sum(CASE WHEN isnan(cash) THEN NULL ELSE cash END), 0) AS cash,
       CAST(count(*) AS BIGINT) AS filings,
       CAST(count(DISTINCT rssdid) AS BIGINT) AS banks
FROM staged_panel
WHERE bhcid IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
