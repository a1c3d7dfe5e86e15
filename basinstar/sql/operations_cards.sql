-- needs: fact_production, dim_well
SELECT CAST(count(DISTINCT uwi) AS BIGINT) AS producing_wells, sum(volume_boe) / nullif(count(DISTINCT uwi), 0) AS production_per_well,
  CAST((SELECT count(DISTINCT uwi) FROM dim_well WHERE status = 'ACTIVE') AS BIGINT) AS active_wells,
  CAST((SELECT count(DISTINCT uwi) FROM dim_well WHERE status = 'ABANDONED') AS BIGINT) AS abandoned_wells
FROM fact_production
