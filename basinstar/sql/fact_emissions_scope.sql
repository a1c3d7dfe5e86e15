-- needs: well_emissions, dim_well
SELECT e.date_key, coalesce(d.region, 'Puits hors référentiel AER') AS region, e.scope,
  sum(e.co2_tonnes) AS co2_tonnes, sum(e.ch4_tonnes) AS ch4_tonnes, sum(e.co2eq_total) AS co2eq_total
FROM well_emissions e LEFT JOIN dim_well d ON d.uwi = e.uwi GROUP BY ALL
