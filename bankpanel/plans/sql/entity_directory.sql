-- Names and lifespans of banks and holding companies.
WITH p AS (
  SELECT rssdid, bhcid, CAST(date AS DATE) AS d, CASE WHEN isnan(assets) THEN NULL ELSE assets END AS assets,
         nullif(trim(regexp_replace(name, '[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name
  FROM staged_panel WHERE date IS NOT NULL),
named AS (SELECT rssdid, name FROM (SELECT *, row_number() OVER (PARTITION BY rssdid ORDER BY d DESC, name) AS rn FROM p WHERE name IS NOT NULL) WHERE rn = 1),
b AS (SELECT rssdid, min(d) AS first_date, max(d) AS last_date FROM p WHERE rssdid IS NOT NULL GROUP BY rssdid),
h AS (SELECT bhcid, min(d) AS first_date, max(d) AS last_date FROM p WHERE bhcid <> '0' GROUP BY bhcid),
under AS (
  SELECT h.bhcid, h.first_date, h.last_date, p.rssdid,
         row_number() OVER (PARTITION BY h.bhcid ORDER BY p.rssdid IS NULL, p.assets DESC NULLS LAST, p.rssdid) AS rn
  FROM h JOIN p ON p.bhcid = h.bhcid AND p.d = h.last_date),
w AS (SELECT bhcid, first_date, last_date, max(rssdid) FILTER (WHERE rn = 1) AS lead_bank, count(DISTINCT rssdid) AS banks FROM under GROUP BY ALL)
SELECT 'bank' AS kind, b.rssdid AS unique_id, n.name, first_date, last_date, b.rssdid AS lead_bank, 1 AS banks
FROM b LEFT JOIN named AS n ON n.rssdid = b.rssdid
UNION ALL
SELECT 'holding', w.bhcid, n.name, first_date, last_date, lead_bank, banks FROM w LEFT JOIN named AS n ON n.rssdid = w.lead_bank
