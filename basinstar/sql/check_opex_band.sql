-- needs: fact_production
SELECT * FROM (
  SELECT product_type, sum(volume_boe) AS volume_boe, sum(opex_cad) AS opex_cad, sum(opex_cad) / nullif(sum(volume_boe), 0) AS opex_par_boe
  FROM fact_production WHERE product_type IN ('OIL', 'COND', 'GAS') GROUP BY product_type)
WHERE volume_boe > 0 AND (CASE WHEN product_type = 'GAS' THEN opex_par_boe NOT BETWEEN 4 AND 10 ELSE opex_par_boe NOT BETWEEN 15 AND 30 END)
