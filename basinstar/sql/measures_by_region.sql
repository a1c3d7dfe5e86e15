-- needs: star_rows
SELECT region, sum(volume_boe) AS production_boe, CAST(count(DISTINCT uwi) AS BIGINT) AS producing_wells,
  sum(volume_boe) / nullif(count(DISTINCT uwi), 0) AS production_per_well,
  sum(revenu_estime_cad) AS revenue, sum(opex_cad) AS opex,
  sum(opex_cad) / nullif(sum(volume_boe), 0) AS opex_per_boe,
  sum(revenu_estime_cad) / nullif(sum(volume_boe), 0) AS revenue_per_boe,
  (sum(revenu_estime_cad) - coalesce(sum(opex_cad), 0)) / nullif(sum(revenu_estime_cad), 0) AS operating_margin,
  sum(co2_tonnes) AS co2_scope1, sum(co2eq_tonnes) AS co2e_total,
  sum(co2_tonnes) / nullif(sum(volume_boe), 0) AS carbon_intensity,
  (sum(co2_tonnes) / nullif(sum(volume_boe), 0) - 0.040) / 0.040 AS target_gap
FROM star_rows GROUP BY region
