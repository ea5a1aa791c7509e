-- Quartile series rows with display label and sort position.
SELECT dataset, unique_id, CAST(ds AS DATE) AS ds, y,
       list_extract(['Q1 (Smallest Banks)', 'Q2', 'Q3', 'Q4 (Largest Banks)'], p) AS quartile,
       CAST(p - 1 AS INTEGER) AS sort_order
FROM (
  SELECT *, CASE dataset
              WHEN 'leverage_ew_quartile' THEN list_position(['Q1_small_ew', 'Q2_ew', 'Q3_ew', 'Q4_large_ew'], unique_id)
              ELSE list_position(['Q1_small_vw', 'Q2_vw', 'Q3_vw', 'Q4_large_vw'], unique_id) END AS p
  FROM cohort_series
  WHERE dataset IN ('leverage_ew_quartile', 'leverage_vw_quartile'))
ORDER BY dataset, sort_order, ds
