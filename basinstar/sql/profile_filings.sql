-- needs: typed_lines, clean_filings
WITH r AS (
  SELECT count(*) AS raw_rows,
    count(*) FILTER (WHERE operator_id IS NULL) AS raw_null_operator_id,
    count(*) FILTER (WHERE uwi IS NULL) AS raw_null_uwi,
    count(*) FILTER (WHERE date IS NULL) AS raw_null_date,
    count(*) FILTER (WHERE product_type IS NULL) AS raw_null_product_type,
    count(*) FILTER (WHERE activity_type IS NULL) AS raw_null_activity_type,
    count(*) FILTER (WHERE volume_brut IS NULL) AS raw_null_volume_brut,
    count(*) FILTER (WHERE volume_brut < 0) AS raw_negative_volumes
  FROM typed_lines
), c AS (
  SELECT count(*) AS clean_rows, min(date_key) AS clean_first_month, max(date_key) AS clean_last_month,
    count(DISTINCT date_key) AS clean_distinct_months, count(DISTINCT uwi) AS clean_distinct_ids,
    count(DISTINCT operator_id) AS clean_distinct_operators
  FROM clean_filings
)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'raw_rows' AS metric, raw_rows AS value FROM r
  UNION ALL SELECT 'clean_rows', clean_rows FROM c
  UNION ALL SELECT 'clean_first_month', clean_first_month FROM c
  UNION ALL SELECT 'clean_last_month', clean_last_month FROM c
  UNION ALL SELECT 'clean_distinct_months', clean_distinct_months FROM c
  UNION ALL SELECT 'clean_distinct_ids', clean_distinct_ids FROM c
  UNION ALL SELECT 'clean_distinct_operators', clean_distinct_operators FROM c
  UNION ALL SELECT 'raw_null_operator_id', raw_null_operator_id FROM r
  UNION ALL SELECT 'raw_null_uwi', raw_null_uwi FROM r
  UNION ALL SELECT 'raw_null_date', raw_null_date FROM r
  UNION ALL SELECT 'raw_null_product_type', raw_null_product_type FROM r
  UNION ALL SELECT 'raw_null_activity_type', raw_null_activity_type FROM r
  UNION ALL SELECT 'raw_null_volume_brut', raw_null_volume_brut FROM r
  UNION ALL SELECT 'raw_negative_volumes', raw_negative_volumes FROM r
)
