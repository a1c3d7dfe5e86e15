-- needs: monthly_volumes, well_regions, reporting_window
WITH sold AS (
  SELECT upper(trim(uwi)) AS well, product_type, make_date(date_key // 100, date_key % 100, 1) AS month, sum(volume_boe) AS boe
  FROM monthly_volumes GROUP BY 1, 2, 3
),
starts AS (SELECT well, min(month) AS start FROM sold GROUP BY well HAVING min(month) >= DATE '2024-10-01'),
points AS (
  SELECT region, p.product_type, CAST(date_diff('month', start, g.date) AS INTEGER) AS age, coalesce(s.boe, 0) AS boe
  FROM (SELECT DISTINCT well, product_type FROM sold) p JOIN starts USING (well) JOIN well_regions USING (well)
  JOIN reporting_window g ON g.date >= start
  LEFT JOIN sold s ON s.well = p.well AND s.product_type = p.product_type AND s.month = g.date
),
curves AS (
  SELECT region, product_type, age, count(*) AS wells, avg(boe) AS mean_boe, quantile_cont(boe, 0.1) AS low_boe,
    quantile_cont(boe, 0.5) AS median_boe, quantile_cont(boe, 0.9) AS high_boe
  FROM points GROUP BY 1, 2, 3
)
SELECT *, sum(mean_boe) OVER (PARTITION BY region, product_type ORDER BY age) AS cumulative_boe FROM curves
