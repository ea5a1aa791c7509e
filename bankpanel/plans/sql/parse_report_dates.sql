-- Filings per truncated date code, with the code read as yyyyMMdd.
WITH c AS (SELECT CAST(TRY_CAST(trunc(date) AS BIGINT) AS DOUBLE) AS date_code
           FROM bank_filings)
SELECT date_code,
       CAST(strptime(CAST(nullif(CAST(date_code AS BIGINT), 99999) AS VARCHAR), '%Y%m%d') AS DATE) AS report_date,
       CAST(count(*) AS BIGINT) AS filings
FROM c GROUP BY date_code
