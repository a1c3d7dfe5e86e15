-- needs: emitting_lines, well_emissions, monthly_volumes
WITH d AS (SELECT sum(co2_tonnes + 28 * ch4_tonnes) AS declared_co2e FROM emitting_lines),
o AS (SELECT sum(co2eq_total) AS output_co2e, sum(co2eq_hors_puits) AS unallocated_co2e, CAST(count(DISTINCT uwi) AS BIGINT) AS emitters,
             sum(co2_tonnes) AS co2_tonnes, sum(ch4_tonnes) AS ch4_tonnes FROM well_emissions),
b AS (SELECT sum(volume_boe) AS boe FROM monthly_volumes)
SELECT declared_co2e, output_co2e, output_co2e / nullif(declared_co2e, 0) AS conservation,
  output_co2e / nullif(declared_co2e, 0) < 0.95 AS alert, unallocated_co2e, unallocated_co2e / nullif(output_co2e, 0) AS unallocated_share,
  emitters, co2_tonnes, ch4_tonnes, output_co2e / nullif(boe, 0) AS co2e_per_boe
FROM d, o, b
