-- Staged panel from raw filings: codes as digit strings, date parsed, NaN measures as NULL.
WITH s AS (
  SELECT CAST(nullif(rssdid, 99999) AS VARCHAR) AS rssdid, CAST(nullif(TRY_CAST(trunc(chartertype) AS BIGINT), 99999) AS VARCHAR) AS chartertype, CAST(nullif(TRY_CAST(trunc(cert) AS BIGINT), 99999) AS VARCHAR) AS cert,
         CAST(nullif(bhcid, 99999) AS VARCHAR) AS bhcid, CAST(nullif(TRY_CAST(trunc(date) AS BIGINT), 99999) AS VARCHAR) AS date_digits, CAST(nullif(TRY_CAST(trunc(year) AS BIGINT), 99999) AS VARCHAR) AS year, CAST(nullif(TRY_CAST(trunc(month) AS BIGINT), 99999) AS VARCHAR) AS month,
         CAST(nullif(TRY_CAST(trunc(quarter) AS BIGINT), 99999) AS VARCHAR) AS quarter, CAST(nullif(TRY_CAST(trunc(day) AS BIGINT), 99999) AS VARCHAR) AS day,
         CASE WHEN isnan(assets) THEN NULL ELSE assets END AS assets,
         CASE WHEN isnan(equity) THEN NULL ELSE equity END AS equity,
         CASE WHEN isnan(cash) THEN NULL ELSE cash END AS cash,
         CASE WHEN isnan(deposits) THEN NULL ELSE deposits END AS deposits,
         CASE WHEN isnan(loans) THEN NULL ELSE loans END AS loans,
         name
  FROM bank_filings)
SELECT rssdid, chartertype, cert, bhcid, CAST(strptime(date_digits, '%Y%m%d') AS DATE) AS date,
       year, month, quarter, day, assets, equity, cash, deposits, loans, name
FROM s
