-- needs: well_register, marketed_lines
SELECT uwi, operator_name, area, region, field, well_type, status, spud_date, latitude, longitude FROM well_register
UNION ALL
SELECT min(uwi), NULL, NULL, 'Puits hors référentiel AER', NULL, NULL, NULL, CAST(NULL AS DATE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM marketed_lines m
WHERE uwi IS NOT NULL AND upper(trim(uwi)) NOT IN (SELECT upper(trim(uwi)) FROM well_register)
GROUP BY upper(trim(uwi))
