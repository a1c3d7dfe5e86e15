-- needs: operator_well_volumes, operator_names
WITH held AS (
  SELECT operator_id, upper(trim(uwi)) AS well,
    coalesce(sum(volume_boe) FILTER (date_key BETWEEN 202504 AND 202506), 0) AS b,
    coalesce(sum(volume_boe) FILTER (date_key BETWEEN 202604 AND 202606), 0) AS a
  FROM operator_well_volumes WHERE date_key BETWEEN 202504 AND 202506 OR date_key BETWEEN 202604 AND 202606 GROUP BY 1, 2
),
fates AS (
  SELECT *, a - b AS change, CASE
    WHEN b > 0 AND a > 0 THEN 'kept'
    WHEN b = 0 THEN CASE WHEN EXISTS (SELECT 1 FROM held o WHERE o.well = h.well AND o.operator_id <> h.operator_id AND o.b > 0) THEN 'acquired' ELSE 'started' END
    ELSE CASE WHEN EXISTS (SELECT 1 FROM held o WHERE o.well = h.well AND o.operator_id <> h.operator_id AND o.a > 0) THEN 'sold' ELSE 'stopped' END
  END AS fate
  FROM held h
)
SELECT operator_id, any_value(n.name) AS operator_name, sum(b) AS boe_before, sum(a) AS boe_after,
  coalesce(sum(change) FILTER (fate = 'kept'), 0) AS kept, coalesce(sum(change) FILTER (fate = 'acquired'), 0) AS acquired,
  coalesce(sum(change) FILTER (fate = 'started'), 0) AS started, coalesce(sum(change) FILTER (fate = 'sold'), 0) AS sold,
  coalesce(sum(change) FILTER (fate = 'stopped'), 0) AS stopped
FROM fates LEFT JOIN operator_names n ON n.code = operator_id GROUP BY operator_id
