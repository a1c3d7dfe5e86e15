-- needs: monthly_volumes
WITH tops AS (SELECT uwi, product_type, max(volume_boe) AS top FROM monthly_volumes GROUP BY uwi, product_type),
peaks AS (
  SELECT v.uwi, v.product_type, min(v.date_key) AS peak FROM monthly_volumes v JOIN tops USING (uwi, product_type)
  WHERE abs(v.volume_boe - top) <= top * 1e-9 GROUP BY v.uwi, v.product_type
),
points AS (
  SELECT uwi, product_type, peak, volume_boe, ln(volume_boe) AS y, date_key,
    (date_key // 100 - peak // 100) * 12 + date_key % 100 - peak % 100 AS t
  FROM monthly_volumes JOIN peaks USING (uwi, product_type) WHERE date_key >= peak
)
SELECT uwi, product_type, peak AS peak_date_key, max(CASE WHEN t = 0 THEN volume_boe END) AS peak_boe, count(*) AS points,
  -covar_pop(t, y) / var_pop(t) AS monthly_decline, 1 - exp(12 * covar_pop(t, y) / var_pop(t)) AS annual_decline
FROM points GROUP BY uwi, product_type, peak HAVING count(*) >= 6
