-- needs: clean_filings, well_register, monthly_prices, well_costs, well_emissions, dim_date, dim_well, fact_production, fact_monthly_kpis, fact_emissions_scope
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
  SELECT 'stg_production' AS table_name, 'uwi' AS column_name, count(*) FILTER (WHERE uwi IS NULL) AS null_rows FROM clean_filings
  UNION ALL SELECT 'stg_production', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM clean_filings
  UNION ALL SELECT 'stg_production', 'volume_boe', count(*) FILTER (WHERE volume_boe IS NULL) FROM clean_filings
  UNION ALL SELECT 'stg_wells', 'uwi', count(*) FILTER (WHERE uwi IS NULL) FROM well_register
  UNION ALL SELECT 'stg_wells', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM well_register
  UNION ALL SELECT 'stg_wells', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM well_register
  UNION ALL SELECT 'stg_prices', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM monthly_prices
  UNION ALL SELECT 'stg_prices', 'wcs_cad', count(*) FILTER (WHERE wcs_cad IS NULL) FROM monthly_prices
  UNION ALL SELECT 'stg_costs', 'uwi', count(*) FILTER (WHERE uwi IS NULL) FROM well_costs
  UNION ALL SELECT 'stg_costs', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM well_costs
  UNION ALL SELECT 'stg_emissions', 'uwi', count(*) FILTER (WHERE uwi IS NULL) FROM well_emissions
  UNION ALL SELECT 'stg_emissions', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM well_emissions
  UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'date', count(*) FILTER (WHERE date IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_puits', 'uwi', count(*) FILTER (WHERE uwi IS NULL) FROM dim_well
  UNION ALL SELECT 'fact_production_enriched', 'uwi', count(*) FILTER (WHERE uwi IS NULL) FROM fact_production
  UNION ALL SELECT 'fact_production_enriched', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_production
  UNION ALL SELECT 'fact_kpis_mensuels', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_monthly_kpis
  UNION ALL SELECT 'fact_emissions_scope', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_emissions_scope
) WHERE null_rows > 0
