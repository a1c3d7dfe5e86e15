-- needs: monthly_prices
SELECT date_key, rule, value FROM (
  SELECT date_key, 'wcs_nonpositive' AS rule, wcs_usd AS value FROM monthly_prices WHERE wcs_usd <= 0
  UNION ALL SELECT date_key, 'spread_out_of_band', wti_usd - wcs_usd FROM monthly_prices WHERE wti_usd - wcs_usd NOT BETWEEN 0 AND 45
  UNION ALL SELECT date_key, 'fx_out_of_band', taux_usdcad FROM monthly_prices WHERE taux_usdcad NOT BETWEEN 1.20 AND 1.50
  UNION ALL SELECT date_key, 'gas_out_of_band', gaz_cad_gj FROM monthly_prices WHERE gaz_cad_gj NOT BETWEEN 0 AND 25
  UNION ALL SELECT date_key, 'gas_carried', gaz_cad_gj FROM monthly_prices WHERE gaz_prix_reporte
  UNION ALL SELECT date_key, 'null_price', CAST(NULL AS DOUBLE) FROM monthly_prices
    WHERE wti_usd IS NULL OR wcs_usd IS NULL OR taux_usdcad IS NULL OR wcs_cad IS NULL OR gaz_cad_gj IS NULL
)
