-- needs: monthly_prices
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM monthly_prices)
SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS annee,
  CAST(quarter(d) AS INTEGER) AS trimestre, CAST(month(d) AS INTEGER) AS mois, monthname(d) AS mois_nom,
  month(d) IN (1, 2, 3) AS is_hiver
FROM b, unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(d)
WHERE b.lo IS NOT NULL
