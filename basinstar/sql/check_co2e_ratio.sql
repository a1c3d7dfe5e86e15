-- needs: fact_production
SELECT * FROM (SELECT sum(co2_tonnes) AS co2_tonnes, sum(co2eq_tonnes) AS co2eq_tonnes, sum(co2eq_tonnes) / nullif(sum(co2_tonnes), 0) AS ratio
               FROM fact_production)
WHERE co2_tonnes > 0 AND (ratio < 1.0 OR ratio > 1.5)
