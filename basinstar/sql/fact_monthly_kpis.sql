-- needs: fact_production, dim_well, well_costs, well_emissions
WITH wmo AS (SELECT date_key, uwi, sum(volume_boe) AS boe, sum(revenu_estime_cad) AS rev FROM fact_production GROUP BY ALL),
op AS (SELECT uwi, date_key, sum(opex_total) AS opex FROM well_costs GROUP BY ALL),
cx AS (SELECT uwi, min(date_key) AS date_key, arg_min(capex, date_key) AS capex FROM well_costs GROUP BY uwi),
pw AS (
  SELECT w.date_key, coalesce(d.region, 'Puits hors référentiel AER') AS region, w.boe, w.rev,
    coalesce(op.opex, 0) AS opex, coalesce(cx.capex, 0) AS capex
  FROM wmo w LEFT JOIN dim_well d ON d.uwi = w.uwi
  LEFT JOIN op ON op.uwi = w.uwi AND op.date_key = w.date_key
  LEFT JOIN cx ON cx.uwi = w.uwi AND cx.date_key = w.date_key
),
k AS (SELECT date_key, region, sum(boe) AS production_boe, sum(rev) AS revenu_estime_cad, sum(opex) AS opex_total_cad,
        sum(capex) AS capex_total_cad FROM pw GROUP BY ALL),
co AS (SELECT e.date_key, coalesce(d.region, 'Puits hors référentiel AER') AS region, sum(e.co2_tonnes) AS co2
       FROM well_emissions e LEFT JOIN dim_well d ON d.uwi = e.uwi GROUP BY ALL)
SELECT k.date_key, k.region, production_boe, revenu_estime_cad, opex_total_cad, capex_total_cad,
  coalesce(co.co2, 0) AS co2_tonnes,
  CASE WHEN production_boe > 0 THEN opex_total_cad / production_boe END AS opex_par_boe,
  CASE WHEN production_boe > 0 THEN coalesce(co.co2, 0) / production_boe END AS intensite_carbone
FROM k LEFT JOIN co ON co.date_key IS NOT DISTINCT FROM k.date_key AND co.region = k.region
