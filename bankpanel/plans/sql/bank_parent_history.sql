-- Spells of a bank with one parent: runs of the bank's known dates that name it.
WITH k AS (
  SELECT DISTINCT rssdid, bhcid, CAST(date AS DATE) AS d FROM staged_panel
  WHERE rssdid IS NOT NULL AND bhcid IS NOT NULL AND date IS NOT NULL),
days AS (
  SELECT rssdid, d, lag(d) OVER (PARTITION BY rssdid ORDER BY d) AS before
  FROM (SELECT DISTINCT rssdid, d FROM k)),
starts AS (
  SELECT k.rssdid, k.bhcid, k.d,
         CASE WHEN p.d IS NULL THEN 1 ELSE 0 END AS opens
  FROM k JOIN days USING (rssdid, d)
  LEFT JOIN k AS p ON p.rssdid = k.rssdid AND p.bhcid = k.bhcid AND p.d = days.before),
spells AS (
  SELECT rssdid, bhcid, d, sum(opens) OVER (PARTITION BY rssdid, bhcid ORDER BY d) AS spell FROM starts)
SELECT rssdid, bhcid, min(d) AS first_date, max(d) AS last_date, count(*) AS dates
FROM spells GROUP BY rssdid, bhcid, spell
