-- Count, mean, sample std, min, interpolated quartiles and max per dataset.
SELECT dataset, CAST(count(y) AS BIGINT) AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75, max(y) AS max
FROM bank_series GROUP BY dataset
