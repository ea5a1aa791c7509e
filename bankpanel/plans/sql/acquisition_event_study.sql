-- Leverage of banks, against all filings of the date, around joining another holding company.
WITH k AS (
  SELECT DISTINCT rssdid, bhcid, CAST(date AS DATE) AS d FROM staged_panel
  WHERE rssdid IS NOT NULL AND bhcid IS NOT NULL AND date IS NOT NULL),
days AS (SELECT rssdid, d, lag(d) OVER (PARTITION BY rssdid ORDER BY d) AS before FROM (SELECT DISTINCT rssdid, d FROM k)),
e AS (
  SELECT DISTINCT k.rssdid, k.d AS event FROM k JOIN days USING (rssdid, d)
  WHERE k.bhcid <> '0' AND days.before IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM k AS p WHERE p.rssdid = k.rssdid AND p.bhcid = k.bhcid AND p.d = days.before)),
l AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets / equity AS y FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets) AND isfinite(assets / equity)
    AND rssdid IS NOT NULL AND date IS NOT NULL),
x AS (SELECT rssdid, d, y - avg(y) OVER (PARTITION BY d) AS excess FROM l)
SELECT CAST(date_diff('quarter', event, d) AS INT) AS quarter, count(DISTINCT (e.rssdid, event)) AS events, avg(excess) AS excess
FROM e JOIN x USING (rssdid) GROUP BY 1
