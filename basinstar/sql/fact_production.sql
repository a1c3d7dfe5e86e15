-- needs: marketed_lines, monthly_prices, well_costs, well_emissions
WITH l AS (SELECT * FROM marketed_lines),
wmp AS (SELECT uwi, date_key, product_type, sum(volume_boe) AS boe FROM l WHERE date_key IS NOT NULL GROUP BY ALL),
wm AS (SELECT uwi, date_key, sum(boe) AS boe FROM wmp GROUP BY ALL),
cum AS (SELECT uwi, date_key, sum(boe) OVER (PARTITION BY uwi ORDER BY date_key RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM wm),
c AS (SELECT uwi, date_key, product_type, sum(opex_total) AS opex FROM well_costs GROUP BY ALL),
e AS (SELECT uwi, date_key, sum(co2_tonnes) AS co2, sum(co2eq_total) AS co2e FROM well_emissions GROUP BY ALL)
SELECT l.date_key, l.uwi, l.product_type, l.activity_type, l.volume_boe, l.volume_brut, p.wcs_cad, p.gaz_cad_gj,
  CASE WHEN l.product_type IN ('OIL', 'COND') THEN l.volume_boe * p.wcs_cad
       WHEN l.product_type = 'GAS' THEN l.volume_boe * 6.34 * p.gaz_cad_gj ELSE 0.0 END AS revenu_estime_cad,
  coalesce(CASE WHEN wmp.boe <> 0 THEN c.opex / wmp.boe END * l.volume_boe, 0.0) AS opex_cad,
  coalesce(CASE WHEN wm.boe <> 0 THEN e.co2 / wm.boe END * l.volume_boe, 0.0) AS co2_tonnes,
  coalesce(CASE WHEN wm.boe <> 0 THEN e.co2e / wm.boe END * l.volume_boe, 0.0) AS co2eq_tonnes,
  cum.cum AS production_cumulative_boe
FROM l
LEFT JOIN monthly_prices p ON p.date_key = l.date_key
LEFT JOIN wmp ON wmp.uwi = l.uwi AND wmp.date_key = l.date_key AND wmp.product_type = l.product_type
LEFT JOIN wm ON wm.uwi = l.uwi AND wm.date_key = l.date_key
LEFT JOIN cum ON cum.uwi = l.uwi AND cum.date_key = l.date_key
LEFT JOIN c ON c.uwi = l.uwi AND c.date_key = l.date_key AND c.product_type = l.product_type
LEFT JOIN e ON e.uwi = l.uwi AND e.date_key = l.date_key
