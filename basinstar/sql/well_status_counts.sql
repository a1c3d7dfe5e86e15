-- needs: dim_well
SELECT region, CAST(count(DISTINCT uwi) AS BIGINT) AS wells,
  CAST(count(DISTINCT uwi) FILTER (WHERE status = 'ACTIVE') AS BIGINT) AS active_wells,
  CAST(count(DISTINCT uwi) FILTER (WHERE status = 'ABANDONED') AS BIGINT) AS abandoned_wells
FROM dim_well GROUP BY region
