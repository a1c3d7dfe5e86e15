-- needs: well_register
SELECT region, CAST(count(*) AS BIGINT) AS wells FROM well_register GROUP BY region ORDER BY wells DESC, region NULLS LAST
