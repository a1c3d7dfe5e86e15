-- needs: star_rows
SELECT uwi, operator_name, GROUPING(uwi) = 1 AS is_total, sum(volume_boe) AS production_boe
FROM star_rows GROUP BY GROUPING SETS ((uwi, operator_name), ())
