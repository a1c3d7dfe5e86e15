-- needs: register_rows
SELECT uwi, operator_name, area, region, field, well_type, status, spud_date, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY uwi ORDER BY line_no DESC) AS rn FROM register_rows) WHERE rn = 1
