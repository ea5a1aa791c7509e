-- Per dataset and date: median and median minus and plus one sample std.
SELECT dataset, CAST(ds AS DATE) AS ds, quantile_cont(y, 0.5) AS median,
       quantile_cont(y, 0.5) - stddev_samp(y) AS lower, quantile_cont(y, 0.5) + stddev_samp(y) AS upper
FROM bank_series GROUP BY dataset, CAST(ds AS DATE)
