-- needs: typed_lines
-- Clean filings with barrels of oil equivalent, tagged with their file month.
SELECT operator_id, uwi, date, date_key, product_type, activity_type, volume_brut,
  CASE WHEN product_type IN ('OIL', 'COND') THEN volume_brut * CAST(6.29 AS DOUBLE)
       WHEN product_type = 'GAS' THEN volume_brut * CAST(5.885 AS DOUBLE)
       WHEN product_type = 'WATER' THEN CAST(0 AS DOUBLE) END AS volume_boe,
  file_month
FROM typed_lines
WHERE uwi IS NOT NULL
  AND product_type IN ('OIL', 'GAS', 'WATER', 'COND')
  AND activity_type IN ('PROD', 'SHUTIN', 'FUEL', 'VENT', 'FLARE')
  AND volume_brut IS NOT NULL AND volume_brut >= 0
