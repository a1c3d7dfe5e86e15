-- needs: fact_monthly_kpis
WITH r AS (SELECT region, sum(production_boe) AS production_boe, sum(co2_tonnes) AS co2_tonnes FROM fact_monthly_kpis GROUP BY region),
t AS (SELECT sum(co2_tonnes) AS total FROM r)
SELECT region, production_boe, co2_tonnes, co2_tonnes / nullif(production_boe, 0) AS intensite_carbone,
  CASE WHEN region <> 'Puits hors référentiel AER' THEN 'intensity_out_of_band' ELSE 'residual_too_heavy' END AS anomaly
FROM r, t
WHERE (region IS DISTINCT FROM 'Puits hors référentiel AER' AND production_boe > 0
       AND (co2_tonnes / production_boe < 0.005 OR co2_tonnes / production_boe > 0.080))
   OR (region = 'Puits hors référentiel AER' AND co2_tonnes > 0.10 * t.total)
