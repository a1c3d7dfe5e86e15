-- needs: emitting_lines, operator_well_volumes
SELECT operator_id, date_key, sum(co2) AS co2_tonnes, sum(ch4) AS ch4_tonnes, sum(co2 + 28 * ch4) AS co2e_total,
  sum(CASE WHEN is_well THEN co2 + 28 * ch4 ELSE 0 END) AS co2e_declared,
  CASE WHEN sum(boe) > 0 THEN sum(CASE WHEN is_well THEN 0 ELSE co2 + 28 * ch4 END) ELSE 0 END AS co2e_allocated,
  CASE WHEN sum(boe) > 0 THEN 0 ELSE sum(CASE WHEN is_well THEN 0 ELSE co2 + 28 * ch4 END) END AS co2e_unallocated,
  sum(boe) AS production_boe, sum(co2 + 28 * ch4) / nullif(sum(boe), 0) AS co2e_per_boe
FROM (
  SELECT operator_id, date_key, is_well, co2_tonnes AS co2, ch4_tonnes AS ch4, 0 AS boe FROM emitting_lines
  UNION ALL SELECT operator_id, date_key, true, 0, 0, volume_boe FROM operator_well_volumes
)
GROUP BY operator_id, date_key
