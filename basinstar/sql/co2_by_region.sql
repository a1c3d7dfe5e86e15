-- needs: fact_emissions_scope
SELECT region, sum(co2_tonnes) AS co2_tonnes FROM fact_emissions_scope GROUP BY region
