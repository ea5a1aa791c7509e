-- Changes of system-wide leverage, split by banks that stay, enter and leave.
WITH c AS (
  SELECT rssdid, CAST(date AS DATE) AS d, assets, equity FROM staged_panel
  WHERE equity > 1e-10 AND NOT isnan(equity) AND assets > 0 AND NOT isnan(assets)
    AND isfinite(assets / equity) AND rssdid IS NOT NULL AND date IS NOT NULL),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT d FROM c)),
every AS (SELECT d, sum(assets) / sum(equity) AS lev FROM c GROUP BY d),
stay AS (
  SELECT DISTINCT days.d, days.p, now.rssdid
  FROM days JOIN c AS now ON now.d = days.d JOIN c AS old ON old.d = days.p AND old.rssdid = now.rssdid),
late AS (SELECT stay.d, sum(assets) / sum(equity) AS lev FROM stay JOIN c ON c.d = stay.d AND c.rssdid = stay.rssdid GROUP BY stay.d),
early AS (SELECT stay.d, sum(assets) / sum(equity) AS lev FROM stay JOIN c ON c.d = stay.p AND c.rssdid = stay.rssdid GROUP BY stay.d)
SELECT days.d AS ds, days.p AS previous_ds, e.lev AS leverage, e.lev - o.lev AS change,
       late.lev - early.lev AS staying, e.lev - late.lev AS entering, early.lev - o.lev AS leaving
FROM days JOIN every AS e ON e.d = days.d
LEFT JOIN every AS o ON o.d = days.p LEFT JOIN late ON late.d = days.d LEFT JOIN early ON early.d = days.d
