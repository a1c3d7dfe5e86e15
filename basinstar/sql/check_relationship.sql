-- needs: fact_production, dim_well
SELECT uwi, CAST(count(*) AS BIGINT) AS rows FROM fact_production
WHERE uwi IS NOT NULL AND uwi NOT IN (SELECT uwi FROM dim_well) GROUP BY uwi
