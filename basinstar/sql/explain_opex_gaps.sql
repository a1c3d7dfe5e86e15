-- needs: fact_production, well_regions
WITH rows AS (
  SELECT region, product_type, coalesce(opex_cad, 0) AS opex, volume_boe AS boe
  FROM fact_production f JOIN well_regions w ON w.well = upper(trim(f.uwi))
),
basin AS (SELECT product_type, sum(opex) / sum(boe) AS rate, sum(boe) / (SELECT sum(boe) FROM rows) AS share FROM rows GROUP BY 1 HAVING sum(boe) > 0),
whole AS (SELECT sum(opex) / sum(boe) AS rate FROM rows),
regions AS (SELECT region, sum(opex) / sum(boe) AS rate, sum(boe) AS boe FROM rows GROUP BY 1 HAVING sum(boe) > 0),
own AS (SELECT region, product_type, sum(opex) / sum(boe) AS rate, sum(boe) AS boe FROM rows GROUP BY 1, 2 HAVING sum(boe) > 0)
SELECT r.region, b.product_type, coalesce(o.boe / r.boe, 0) AS share, b.share AS basin_share, o.rate AS opex_per_boe, b.rate AS basin_opex_per_boe,
  (coalesce(o.boe / r.boe, 0) - b.share) * (b.rate - whole.rate) AS mix_effect,
  coalesce(o.boe / r.boe * (o.rate - b.rate), 0) AS rate_effect, r.rate - whole.rate AS region_gap
FROM regions r CROSS JOIN basin b CROSS JOIN whole LEFT JOIN own o ON o.region = r.region AND o.product_type = b.product_type
