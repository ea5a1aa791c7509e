-- Leverage of holding companies per date, within size quartiles by count and by share of assets.
WITH s AS (
  SELECT bhcid, CAST(date AS DATE) AS d,
         coalesce(sum(assets) FILTER (WHERE NOT isnan(assets)), 0) AS assets, coalesce(sum(equity) FILTER (WHERE NOT isnan(equity)), 0) AS equity
  FROM staged_panel WHERE bhcid IS NOT NULL AND bhcid <> '0' AND date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT bhcid, d, assets, assets / equity AS lev FROM s WHERE equity > 1e-10 AND assets > 0 AND isfinite(assets / equity)),
f AS (SELECT bhcid, arg_min(assets, d) AS ia FROM c GROUP BY bhcid),
r AS (
  SELECT bhcid, row_number() OVER (ORDER BY ia, bhcid) AS rk, count(*) OVER () AS n,
         sum(CAST(ia AS DECIMAL(38, 6))) OVER (ORDER BY ia, bhcid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(CAST(ia AS DECIMAL(38, 6))) OVER () AS tot
  FROM f),
l AS (
  SELECT bhcid, list_extract(['Q1_small_ew', 'Q2_ew', 'Q3_ew', 'Q4_large_ew'],
                             CASE WHEN n = 1 THEN 1 ELSE greatest(1, (4 * (rk - 1) + n - 2) // (n - 1)) END) AS ew,
         CASE WHEN cum <= tot * 0.25 THEN 'Q1_small_vw' WHEN cum <= tot * 0.50 THEN 'Q2_vw'
              WHEN cum <= tot * 0.75 THEN 'Q3_vw' ELSE 'Q4_large_vw' END AS vw
  FROM r),
x AS (SELECT c.*, l.ew, l.vw FROM c JOIN l USING (bhcid)),
grid AS (SELECT q, d FROM (VALUES ('Q1_small_ew'), ('Q2_ew'), ('Q3_ew'), ('Q4_large_ew')) AS v(q), (SELECT DISTINCT d FROM x))
SELECT grid.q AS unique_id, grid.d AS ds, avg(x.lev) AS y FROM grid LEFT JOIN x ON x.ew = grid.q AND x.d = grid.d GROUP BY 1, 2
UNION ALL
SELECT vw, d, sum(lev * assets) / sum(assets) FROM x GROUP BY 1, 2
