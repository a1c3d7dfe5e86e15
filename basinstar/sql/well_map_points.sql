-- needs: fact_production, dim_well
SELECT f.uwi, d.latitude, d.longitude, d.status, d.operator_name, d.area, d.region, d.field,
  CAST(year(d.spud_date) AS INTEGER) AS spud_year, CAST(month(d.spud_date) AS INTEGER) AS spud_month,
  sum(f.volume_boe) AS volume_boe, sum(f.volume_brut) AS volume_brut, sum(f.wcs_cad) AS wcs_cad_sum,
  max(f.production_cumulative_boe) AS cumulative_boe, sum(f.revenu_estime_cad) AS revenue, avg(f.wcs_cad) AS avg_wcs_cad
FROM fact_production f JOIN dim_well d ON d.uwi = f.uwi
GROUP BY f.uwi, d.latitude, d.longitude, d.status, d.operator_name, d.area, d.region, d.field, d.spud_date
