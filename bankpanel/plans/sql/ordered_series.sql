-- Every row with its position in its dataset's published order.
SELECT dataset,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY unique_id, ds, y) AS BIGINT) AS position,
       unique_id, CAST(ds AS DATE) AS ds, y
FROM bank_series
