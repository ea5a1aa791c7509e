-- (rssdid, date) pairs filed more than once, with distinct measure triples.
SELECT rssdid, CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT {'a': assets, 'e': equity, 'c': cash}) AS BIGINT) AS variants
FROM staged_panel
WHERE rssdid IS NOT NULL AND date IS NOT NULL
GROUP BY rssdid, CAST(date AS DATE)
HAVING count(*) > 1
