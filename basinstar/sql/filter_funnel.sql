-- needs: typed_lines
WITH f AS (
  SELECT
    count(*) AS n0,
    count(*) FILTER (WHERE uwi IS NOT NULL) AS n1,
    count(*) FILTER (WHERE uwi IS NOT NULL AND product_type IN ('OIL', 'GAS', 'WATER', 'COND')) AS n2,
    count(*) FILTER (WHERE uwi IS NOT NULL AND product_type IN ('OIL', 'GAS', 'WATER', 'COND')
                     AND activity_type IN ('PROD', 'SHUTIN', 'FUEL', 'VENT', 'FLARE')) AS n3,
    count(*) FILTER (WHERE uwi IS NOT NULL AND product_type IN ('OIL', 'GAS', 'WATER', 'COND')
                     AND activity_type IN ('PROD', 'SHUTIN', 'FUEL', 'VENT', 'FLARE')
                     AND volume_brut IS NOT NULL AND volume_brut >= 0) AS n4
  FROM typed_lines
), s AS (
  SELECT 1 AS step, 'uwi_not_null' AS rule, n0 AS rows_in, n1 AS rows_out FROM f
  UNION ALL SELECT 2, 'product_accepted', n1, n2 FROM f
  UNION ALL SELECT 3, 'activity_accepted', n2, n3 FROM f
  UNION ALL SELECT 4, 'volume_valid', n3, n4 FROM f
  UNION ALL SELECT 5, 'total', n0, n4 FROM f
)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
  CAST(rows_in - rows_out AS BIGINT) AS rows_removed,
  CASE WHEN rows_in > 0 THEN 100.0 * (rows_in - rows_out) / rows_in END AS pct_removed
FROM s
