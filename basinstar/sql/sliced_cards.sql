-- needs: fact_production, dim_well
WITH k AS (SELECT DISTINCT upper(trim(uwi)) AS k FROM dim_well WHERE region IN ('Nord', 'Central') AND status = 'ACTIVE'),
f AS (SELECT * FROM fact_production WHERE product_type = 'GAS' AND date_key // 100 = 2025 AND upper(trim(uwi)) IN (SELECT k FROM k))
SELECT sum(volume_boe) AS production_boe, sum(revenu_estime_cad) AS revenue,
  sum(opex_cad) / nullif(sum(volume_boe), 0) AS opex_per_boe, sum(co2_tonnes) / nullif(sum(volume_boe), 0) AS carbon_intensity,
  CAST(count(DISTINCT uwi) AS BIGINT) AS producing_wells
FROM f
