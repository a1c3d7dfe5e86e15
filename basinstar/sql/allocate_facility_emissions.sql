-- needs: emitting_lines, operator_well_volumes
WITH fac AS (
  SELECT operator_id, date_key, sum(co2_tonnes) AS co2, sum(ch4_tonnes) AS ch4
  FROM emitting_lines WHERE NOT is_well GROUP BY operator_id, date_key
), tot AS (
  SELECT operator_id, date_key, sum(volume_boe) AS op_boe FROM operator_well_volumes GROUP BY operator_id, date_key
)
SELECT w.operator_id, w.uwi, w.date_key,
  fac.co2 * (w.volume_boe / tot.op_boe) AS co2_tonnes, fac.ch4 * (w.volume_boe / tot.op_boe) AS ch4_tonnes
FROM operator_well_volumes w
JOIN tot USING (operator_id, date_key)
JOIN fac USING (operator_id, date_key)
