-- The nine code columns as digit strings; NaN, NULL and 99999 give NULL.
SELECT CAST(nullif(rssdid, 99999) AS VARCHAR) AS rssdid, CAST(nullif(TRY_CAST(trunc(chartertype) AS BIGINT), 99999) AS VARCHAR) AS chartertype, CAST(nullif(TRY_CAST(trunc(cert) AS BIGINT), 99999) AS VARCHAR) AS cert,
       CAST(nullif(bhcid, 99999) AS VARCHAR) AS bhcid, CAST(nullif(TRY_CAST(trunc(date) AS BIGINT), 99999) AS VARCHAR) AS date, CAST(nullif(TRY_CAST(trunc(year) AS BIGINT), 99999) AS VARCHAR) AS year, CAST(nullif(TRY_CAST(trunc(month) AS BIGINT), 99999) AS VARCHAR) AS month,
       CAST(nullif(TRY_CAST(trunc(quarter) AS BIGINT), 99999) AS VARCHAR) AS quarter, CAST(nullif(TRY_CAST(trunc(day) AS BIGINT), 99999) AS VARCHAR) AS day
FROM bank_filings
