-- needs: dim_region, dim_well, dim_date, fact_production
SELECT 'region' AS slicer, region AS value FROM dim_region WHERE region IS NOT NULL
UNION SELECT 'operator', operator_name FROM dim_well WHERE operator_name IS NOT NULL AND status = 'ACTIVE' AND region IN ('Nord', 'Central')
UNION SELECT 'status', status FROM dim_well WHERE status IS NOT NULL AND region IN ('Nord', 'Central')
UNION SELECT 'uwi', uwi FROM dim_well WHERE uwi IS NOT NULL AND status = 'ACTIVE' AND region IN ('Nord', 'Central')
UNION SELECT 'year', annee::VARCHAR FROM dim_date WHERE date_key = 202503
UNION SELECT 'month', date_key::VARCHAR FROM dim_date WHERE annee = 2025
UNION SELECT 'product', product_type FROM fact_production WHERE date_key = 202503 AND upper(trim(uwi)) IN (
  SELECT upper(trim(uwi)) FROM dim_well WHERE status = 'ACTIVE' AND region IN ('Nord', 'Central'))
