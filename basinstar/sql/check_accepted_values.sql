-- needs: clean_filings, well_emissions, fact_emissions_scope
SELECT table_name, column_name, value, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'stg_production' AS table_name, 'product_type' AS column_name, product_type AS value, count(*) AS n FROM clean_filings
    WHERE product_type NOT IN ('OIL', 'GAS', 'WATER', 'COND') GROUP BY product_type
  UNION ALL SELECT 'stg_production', 'activity_type', activity_type, count(*) FROM clean_filings
    WHERE activity_type NOT IN ('PROD', 'SHUTIN', 'FUEL', 'VENT', 'FLARE') GROUP BY activity_type
  UNION ALL SELECT 'stg_emissions', 'scope', scope, count(*) FROM well_emissions WHERE scope <> 'Scope1' GROUP BY scope
  UNION ALL SELECT 'fact_emissions_scope', 'scope', scope, count(*) FROM fact_emissions_scope WHERE scope <> 'Scope1' GROUP BY scope
)
