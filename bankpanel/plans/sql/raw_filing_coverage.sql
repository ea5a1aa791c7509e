-- Rows, columns, distinct banks and parsed date range of the raw filings.
WITH f AS (
  SELECT rssdid,
         CAST(strptime(CAST(nullif(TRY_CAST(trunc(date) AS BIGINT), 99999)
                            AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM bank_filings)
SELECT CAST(count(*) AS BIGINT) AS rows,
       (SELECT CAST(count(*) AS INTEGER) FROM duckdb_columns() WHERE table_name = 'bank_filings') AS columns,
       CAST(count(DISTINCT rssdid) AS BIGINT) AS banks, min(d) AS first_date, max(d) AS last_date
FROM f
