-- needs: window_lines
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_month, production_month, operator_baid, operator_name, reporting_facility_id,
    from_to_id_type, from_to_id_identifier, activity_id, product_id, volume, hours, received_at) AS copy
  FROM window_lines
  WHERE activity_id = 'PROD' AND product_id IN ('OIL', 'GAS', 'COND') AND from_to_id_identifier IS NOT NULL
    AND try_strptime(production_month, '%Y-%m') IS NOT NULL AND NOT isnan(try_cast(volume AS DOUBLE))
),
boe AS (
  SELECT *, CAST(left(production_month, 4) AS INTEGER) * 100 + CAST(right(production_month, 2) AS INTEGER) AS date_key,
    try_cast(volume AS DOUBLE) * CASE WHEN product_id = 'GAS' THEN 5.885::DOUBLE ELSE 6.29::DOUBLE END AS boe
  FROM numbered
)
SELECT date_key, product_id AS product_type,
  coalesce(sum(boe) FILTER (boe >= 0 AND file_month <= production_month), 0) AS on_time_boe,
  coalesce(sum(boe) FILTER (boe >= 0 AND file_month > production_month), 0) AS late_boe,
  coalesce(sum(boe) FILTER (boe >= 0 AND file_month > production_month), 0) / nullif(sum(boe) FILTER (boe >= 0), 0) AS late_share,
  coalesce(sum(boe) FILTER (boe >= 0 AND copy > 1), 0) AS repeated_boe, coalesce(sum(boe) FILTER (boe < 0), 0) AS withdrawn_boe
FROM boe GROUP BY date_key, product_id
