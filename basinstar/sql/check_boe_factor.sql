-- needs: clean_filings
SELECT product_type, min_ratio, max_ratio, expected FROM (
  SELECT product_type, min(volume_boe / volume_brut) AS min_ratio, max(volume_boe / volume_brut) AS max_ratio,
    CASE WHEN product_type = 'GAS' THEN 5.885 ELSE 6.29 END AS expected
  FROM clean_filings WHERE volume_brut > 0 AND product_type IN ('OIL', 'COND', 'GAS') GROUP BY product_type)
WHERE abs(min_ratio - expected) > 0.01 OR abs(max_ratio - expected) > 0.01
