-- needs: star_rows
SELECT region, CAST(count(*) AS BIGINT) AS months, avg(p) AS monthly_mean, stddev_pop(p) AS monthly_stddev,
  stddev_pop(p) / nullif(avg(p), 0) AS cv
FROM (SELECT region, date_key, sum(volume_boe) AS p FROM star_rows WHERE date_key IS NOT NULL GROUP BY ALL) GROUP BY region
