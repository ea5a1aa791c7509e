-- Quarters between a bank's first and last leverage observation that hold none.
WITH p AS (
  SELECT rssdid, CAST(date AS DATE) AS d, equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
           AND isfinite(assets / equity) AS clean
  FROM staged_panel WHERE rssdid IS NOT NULL AND date IS NOT NULL),
span AS (SELECT rssdid, date_trunc('quarter', min(d)) AS a, date_trunc('quarter', max(d)) AS b FROM p WHERE clean GROUP BY rssdid),
q AS (SELECT rssdid, CAST(unnest(generate_series(a, b, INTERVAL 3 MONTH)) AS DATE) AS s FROM span)
SELECT q.rssdid AS unique_id, last_day(CAST(q.s + INTERVAL 2 MONTH AS DATE)) AS ds, count(p.rssdid) AS filings
FROM q LEFT JOIN p ON p.rssdid = q.rssdid AND date_trunc('quarter', p.d) = q.s
GROUP BY q.rssdid, q.s
HAVING count(*) FILTER (WHERE p.clean) = 0
