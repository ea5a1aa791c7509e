-- Per dataset and date: interpolated median, mean, sample std and count.
SELECT dataset, CAST(ds AS DATE) AS ds, quantile_cont(y, 0.5) AS median, avg(y) AS mean,
       stddev_samp(y) AS std, CAST(count(y) AS BIGINT) AS count
FROM bank_series GROUP BY dataset, CAST(ds AS DATE)
