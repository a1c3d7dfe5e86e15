-- needs: well_costs, fact_production
WITH c AS (SELECT DISTINCT uwi, date_key FROM well_costs), p AS (SELECT DISTINCT uwi, date_key FROM fact_production)
SELECT uwi, date_key, 'costs_only' AS side FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.uwi = c.uwi AND p.date_key = c.date_key)
UNION ALL
SELECT uwi, date_key, 'production_only' FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE p.uwi = c.uwi AND p.date_key = c.date_key)
