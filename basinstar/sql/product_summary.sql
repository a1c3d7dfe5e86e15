-- needs: clean_filings
SELECT product_type, CAST(count(*) AS BIGINT) AS rows,
  round_even(sum(volume_brut), 1) AS volume_brut, round_even(sum(volume_boe), 1) AS volume_boe
FROM clean_filings GROUP BY product_type ORDER BY volume_boe DESC
