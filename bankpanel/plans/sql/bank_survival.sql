-- Kaplan-Meier estimate of how long banks of each size quartile keep filing.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets) AND isfinite(assets / equity) AND rssdid IS NOT NULL),
f AS (SELECT rssdid, assets FROM (SELECT *, row_number() OVER (PARTITION BY rssdid ORDER BY d NULLS LAST, assets) AS rn FROM c) WHERE rn = 1),
r AS (SELECT rssdid, row_number() OVER (ORDER BY assets, rssdid) AS rk, count(*) OVER () AS n FROM f),
k AS (
  SELECT rssdid, ['Q1_small_ew', 'Q2_ew', 'Q3_ew', 'Q4_large_ew'][CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (rk - 1) + n - 2) // (n - 1)) END AS INT)] AS quartile
  FROM r),
a AS (
  SELECT quartile, date_diff('quarter', min(d), max(d)) AS age,
         date_diff('quarter', max(d), (SELECT max(d) FROM c)) > 0 AS ended
  FROM c JOIN k USING (rssdid) WHERE d IS NOT NULL GROUP BY rssdid, quartile),
t AS (
  SELECT g.quartile, g.age, count(*) AS at_risk, count(*) FILTER (WHERE a.age = g.age AND a.ended) AS ended
  FROM (SELECT DISTINCT quartile, age FROM a) AS g JOIN a ON a.quartile = g.quartile AND a.age >= g.age GROUP BY g.quartile, g.age)
SELECT quartile, CAST(age AS INT) AS age, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY quartile ORDER BY age) AS survival
FROM t
