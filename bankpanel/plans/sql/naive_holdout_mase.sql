-- Last-value forecast scored on each series' final four rows.
WITH o AS (
  SELECT dataset, unique_id, y,
         row_number() OVER (PARTITION BY dataset, unique_id ORDER BY ds, y) AS r,
         count(*) OVER (PARTITION BY dataset, unique_id) AS n,
         abs(y - lag(y) OVER (PARTITION BY dataset, unique_id ORDER BY ds, y)) AS d
  FROM bank_series),
f AS (SELECT dataset, unique_id, max(CASE WHEN r = n - 4 THEN y END) AS fc FROM o WHERE n >= 6 GROUP BY 1, 2),
s AS (
  SELECT o.dataset, o.unique_id,
         avg(CASE WHEN o.r > o.n - 4 THEN abs(o.y - f.fc) END) AS mae,
         avg(CASE WHEN o.r >= 2 AND o.r <= o.n - 4 THEN o.d END) AS scale
  FROM o JOIN f USING (dataset, unique_id) GROUP BY 1, 2)
SELECT dataset, unique_id, mae, scale, CASE WHEN scale = 0 THEN NULL ELSE mae / scale END AS mase FROM s
