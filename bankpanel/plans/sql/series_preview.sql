-- First five rows of each dataset by unique_id as text, then ds, then y.
SELECT dataset, CAST(position AS INTEGER) AS position, unique_id, ds, y FROM (
  SELECT dataset, unique_id, CAST(ds AS DATE) AS ds, y,
         row_number() OVER (PARTITION BY dataset ORDER BY unique_id, ds, y) AS position
  FROM bank_series)
WHERE position <= 5
