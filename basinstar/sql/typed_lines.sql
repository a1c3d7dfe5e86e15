-- needs: window_lines
-- Window lines renamed and typed; bad months and volumes become null.
SELECT
  operator_baid AS operator_id,
  from_to_id_identifier AS uwi,
  CAST(try_strptime(production_month, '%Y-%m') AS DATE) AS date,
  CAST(year(try_strptime(production_month, '%Y-%m')) * 100 + month(try_strptime(production_month, '%Y-%m')) AS INTEGER) AS date_key,
  product_id AS product_type,
  activity_id AS activity_type,
  CASE WHEN isnan(try_cast(volume AS DOUBLE)) THEN NULL ELSE try_cast(volume AS DOUBLE) END AS volume_brut,
  file_month
FROM window_lines
