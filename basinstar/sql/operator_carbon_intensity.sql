-- needs: emitting_lines, operator_well_volumes
WITH producing AS (SELECT DISTINCT operator_id, date_key FROM operator_well_volumes),
e AS (
  SELECT l.operator_id, sum(l.co2_tonnes) AS co2_tonnes, sum(l.co2_tonnes + 28 * l.ch4_tonnes) AS co2e_tonnes,
    sum(CASE WHEN NOT l.is_well AND p.operator_id IS NULL THEN l.co2_tonnes + 28 * l.ch4_tonnes ELSE 0 END) AS unallocated_co2e
  FROM emitting_lines l LEFT JOIN producing p ON p.operator_id = l.operator_id AND p.date_key = l.date_key
  GROUP BY l.operator_id
),
b AS (SELECT operator_id, sum(volume_boe) AS volume_boe FROM operator_well_volumes GROUP BY operator_id)
SELECT coalesce(b.operator_id, e.operator_id) AS operator_id, b.volume_boe, e.co2_tonnes, e.co2e_tonnes, e.unallocated_co2e,
  e.co2_tonnes / nullif(b.volume_boe, 0) AS carbon_intensity
FROM b FULL JOIN e ON e.operator_id = b.operator_id
