-- needs: well_register
WITH b AS (SELECT min(spud_date) AS lo, max(spud_date) AS hi FROM well_register)
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day
FROM b, unnest(generate_series(CAST(make_date(year(b.lo), 1, 1) AS TIMESTAMP), CAST(make_date(year(b.hi), 12, 31) AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
WHERE b.lo IS NOT NULL
