-- needs: emitting_lines, operator_well_volumes
SELECT uwi AS facility_id, date_key, sum(co2_tonnes) AS co2_tonnes, sum(ch4_tonnes) AS ch4_tonnes,
  sum(co2_tonnes) + 28 * sum(ch4_tonnes) AS co2eq_total
FROM emitting_lines e
WHERE NOT is_well AND NOT EXISTS (
  SELECT 1 FROM operator_well_volumes w WHERE w.operator_id = e.operator_id AND w.date_key = e.date_key)
GROUP BY uwi, date_key
