-- Observations and span of every series.
SELECT dataset, unique_id, CAST(count(*) AS BIGINT) AS observations,
       CAST(min(ds) AS DATE) AS first_ds, CAST(max(ds) AS DATE) AS last_ds
FROM bank_series GROUP BY dataset, unique_id
