-- needs: fact_production
SELECT * FROM (SELECT product_type, sum(volume_boe) AS volume_boe, sum(revenu_estime_cad) AS revenu_estime_cad FROM fact_production GROUP BY product_type)
WHERE volume_boe > 0 AND (revenu_estime_cad IS NULL OR revenu_estime_cad <= 0)
