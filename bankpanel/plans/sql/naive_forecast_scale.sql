-- Per series: observations and mean absolute one-step change.
WITH o AS (
  SELECT dataset, unique_id, y, lag(y) OVER (PARTITION BY dataset, unique_id ORDER BY ds, y) AS p
  FROM bank_series)
SELECT dataset, unique_id, CAST(count(*) AS BIGINT) AS observations, avg(abs(y - p)) AS scale
FROM o GROUP BY dataset, unique_id
