-- needs: fact_production
SELECT sum(co2_tonnes) AS co2_scope1, sum(co2eq_tonnes) AS co2e_total, sum(co2_tonnes) / nullif(sum(volume_boe), 0) AS carbon_intensity,
  0.040 AS target, (sum(co2_tonnes) / nullif(sum(volume_boe), 0) - 0.040) / 0.040 AS target_gap
FROM fact_production
