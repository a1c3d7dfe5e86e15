-- needs: fact_production, dim_well, fact_monthly_kpis, fact_emissions_scope
WITH roles AS (SELECT * FROM (VALUES ('Nord'), ('Sud'), ('Admin')) AS t(role)),
f AS (SELECT r.role, f.* FROM roles r JOIN fact_production f
      ON r.role = 'Admin' OR f.uwi IN (SELECT uwi FROM dim_well WHERE region = r.role))
SELECT r.role,
  (SELECT sum(volume_boe) FROM f WHERE f.role = r.role) AS production_boe,
  (SELECT sum(revenu_estime_cad) FROM f WHERE f.role = r.role) AS revenue,
  (SELECT sum(opex_cad) / nullif(sum(volume_boe), 0) FROM f WHERE f.role = r.role) AS opex_per_boe,
  (SELECT sum(co2_tonnes) / nullif(sum(volume_boe), 0) FROM f WHERE f.role = r.role) AS carbon_intensity,
  CAST((SELECT count(*) FROM dim_well d WHERE r.role = 'Admin' OR d.region = r.role) AS BIGINT) AS wells,
  (SELECT sum(co2_tonnes) FROM fact_monthly_kpis k WHERE r.role = 'Admin' OR k.region = r.role) AS kpi_co2,
  (SELECT sum(co2_tonnes) FROM fact_emissions_scope s WHERE r.role = 'Admin' OR s.region = r.role) AS scope_co2
FROM roles r
