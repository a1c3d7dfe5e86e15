-- needs: well_costs, monthly_volumes
WITH r AS (SELECT c.product_type, c.opex_total, m.volume_boe, c.opex_total / m.volume_boe AS x
           FROM well_costs c JOIN monthly_volumes m USING (uwi, date_key, product_type)),
g AS (SELECT product_type, opex_total, volume_boe, x FROM r UNION ALL SELECT 'ALL', opex_total, volume_boe, x FROM r)
SELECT product_type, CAST(count(*) AS BIGINT) AS rows, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.5) AS p50,
  quantile_cont(x, 0.95) AS p95, sum(opex_total) / sum(volume_boe) AS weighted,
  CAST(count(*) FILTER (WHERE x < 2 OR x > 60) AS BIGINT) AS outside_2_60
FROM g GROUP BY product_type
