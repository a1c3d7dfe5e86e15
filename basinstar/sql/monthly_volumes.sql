-- needs: marketed_lines
SELECT uwi, date_key, product_type, sum(volume_boe) AS volume_boe
FROM marketed_lines WHERE date_key IS NOT NULL
GROUP BY uwi, date_key, product_type HAVING sum(volume_boe) > 0
