-- needs: well_register, monthly_prices, dim_date, dim_well
SELECT table_name, column_name, value, CAST(n AS BIGINT) AS occurrences FROM (
  SELECT 'stg_wells' AS table_name, 'uwi' AS column_name, uwi AS value, count(*) AS n FROM well_register WHERE uwi IS NOT NULL GROUP BY uwi
  UNION ALL SELECT 'stg_prices', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM monthly_prices WHERE date_key IS NOT NULL GROUP BY date_key
  UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key
  UNION ALL SELECT 'dim_puits', 'uwi', uwi, count(*) FROM dim_well WHERE uwi IS NOT NULL GROUP BY uwi
) WHERE n > 1
