-- needs: star_rows, dim_date
SELECT region, CAST((SELECT max(date_key) FROM dim_date) AS INTEGER) AS anchor_date_key,
  sum(volume_boe) FILTER (WHERE date_key = (SELECT max(date_key) FROM dim_date)) AS production_boe
FROM star_rows GROUP BY region
