-- Rows, distinct series and date range per published dataset.
SELECT dataset, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT unique_id) AS BIGINT) AS series,
       CAST(min(ds) AS DATE) AS first_ds, CAST(max(ds) AS DATE) AS last_ds
FROM bank_series GROUP BY dataset
