-- needs: fact_production
SELECT sum(volume_boe) AS production_boe, sum(revenu_estime_cad) AS revenue,
  sum(opex_cad) / nullif(sum(volume_boe), 0) AS opex_per_boe, sum(co2_tonnes) / nullif(sum(volume_boe), 0) AS carbon_intensity
FROM fact_production
