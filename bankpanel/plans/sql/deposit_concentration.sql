-- Concentration of deposits per date; banks of one holding company are one owner.
WITH f AS (
  SELECT CAST(date AS DATE) AS ds, CASE WHEN bhcid <> '0' THEN 'company ' || bhcid ELSE 'bank ' || rssdid END AS owner,
         CASE WHEN isnan(deposits) THEN 0 ELSE coalesce(deposits, 0) END AS deposits
  FROM staged_panel WHERE date IS NOT NULL),
o AS (SELECT ds, owner, sum(deposits) AS deposits FROM f WHERE owner IS NOT NULL GROUP BY ds, owner HAVING sum(deposits) > 0),
t AS (SELECT ds, owner, deposits, sum(deposits) OVER (PARTITION BY ds) AS total FROM o)
SELECT ds, count(*) AS owners, max(total) AS deposits, sum((deposits / total) * (deposits / total)) AS hhi FROM t GROUP BY ds
