-- needs: fact_production
SELECT date_key, sum(volume_boe) AS production_boe, avg(wcs_cad) AS avg_wcs_cad FROM fact_production GROUP BY date_key
