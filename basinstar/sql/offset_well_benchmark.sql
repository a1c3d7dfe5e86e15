-- needs: well_register, well_positions, monthly_volumes
WITH sold AS (SELECT upper(trim(uwi)) AS well, sum(volume_boe) AS boe FROM monthly_volumes GROUP BY 1),
producing AS (
  SELECT r.uwi, r.operator_name, s.boe, radians(p.latitude) AS lat, radians(p.longitude_corrected) AS lon
  FROM well_register r JOIN sold s ON s.well = upper(trim(r.uwi)) LEFT JOIN well_positions p ON p.uwi = r.uwi
)
SELECT a.uwi, any_value(a.operator_name) AS operator_name, any_value(a.boe) AS production_boe, count(b.uwi) AS neighbours,
  avg(b.boe) AS neighbour_mean_boe, any_value(a.boe) / avg(b.boe) AS ratio
FROM producing a LEFT JOIN producing b ON a.uwi <> b.uwi
  AND 2 * 6371 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 5
GROUP BY a.uwi
