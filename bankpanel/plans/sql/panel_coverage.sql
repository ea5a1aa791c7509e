-- Rows, columns, distinct banks and date range of the staged panel.
SELECT CAST(count(*) AS BIGINT) AS rows,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'staged_panel') AS columns,
       CAST(count(DISTINCT rssdid) AS BIGINT) AS banks,
       CAST(min(date) AS DATE) AS first_date, CAST(max(date) AS DATE) AS last_date
FROM staged_panel
