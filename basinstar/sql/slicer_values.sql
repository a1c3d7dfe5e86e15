-- needs: fact_production, dim_well, dim_date
SELECT DISTINCT slicer, value FROM (
  SELECT 'product' AS slicer, product_type AS value FROM fact_production
  UNION ALL SELECT 'region', region FROM dim_well
  UNION ALL SELECT 'operator', operator_name FROM dim_well
  UNION ALL SELECT 'status', status FROM dim_well
  UNION ALL SELECT 'uwi', uwi FROM dim_well
  UNION ALL SELECT 'year', CAST(annee AS VARCHAR) FROM dim_date
  UNION ALL SELECT 'month', CAST(date_key AS VARCHAR) FROM dim_date
) WHERE value IS NOT NULL
