-- needs: star_rows
SELECT date_key, region, production_boe, production_boe / nullif(sum(production_boe) OVER (PARTITION BY date_key), 0) AS share
FROM (SELECT date_key, region, sum(volume_boe) AS production_boe FROM star_rows GROUP BY ALL)
