-- needs: dim_well
SELECT upper(trim(uwi)) AS well, min(region) AS region FROM dim_well GROUP BY 1
