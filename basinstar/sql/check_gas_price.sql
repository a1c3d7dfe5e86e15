-- needs: monthly_prices
SELECT * FROM (
  SELECT CAST(count(*) AS BIGINT) AS months, CAST(count(gaz_cad_gj) AS BIGINT) AS filled,
    CAST(count(*) FILTER (WHERE gaz_cad_gj < 0 OR gaz_cad_gj > 25) AS BIGINT) AS out_of_band,
    CAST(count(*) FILTER (WHERE gaz_prix_reporte) AS BIGINT) AS carried
  FROM monthly_prices)
WHERE filled < months OR out_of_band > 0 OR carried > 3
