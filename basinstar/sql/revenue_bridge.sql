-- needs: fact_production, well_regions, dim_date
WITH bounds AS (SELECT max(date) AS last FROM dim_date),
years AS (
  SELECT date_key, date > last - INTERVAL 12 MONTH AS later FROM dim_date, bounds WHERE date > last - INTERVAL 24 MONTH
),
wells AS (
  SELECT upper(trim(uwi)) AS well, product_type,
    coalesce(sum(volume_boe) FILTER (NOT later), 0) AS v0, coalesce(sum(revenu_estime_cad) FILTER (NOT later), 0) AS r0,
    coalesce(sum(volume_boe) FILTER (later), 0) AS v1, coalesce(sum(revenu_estime_cad) FILTER (later), 0) AS r1
  FROM fact_production JOIN years USING (date_key) GROUP BY 1, 2
)
SELECT region, product_type, sum(r0) AS revenue_before, sum(r1) AS revenue_after,
  coalesce(sum(r1) FILTER (v0 = 0), 0) AS new_wells, coalesce(-sum(r0) FILTER (v1 = 0), 0) AS stopped_wells,
  coalesce(sum((v1 - v0) * (r0 / v0)) FILTER (v0 > 0 AND v1 > 0), 0) AS volume_effect,
  coalesce(sum(v1 * (r1 / v1 - r0 / v0)) FILTER (v0 > 0 AND v1 > 0), 0) AS price_effect
FROM wells JOIN well_regions USING (well) GROUP BY region, product_type
