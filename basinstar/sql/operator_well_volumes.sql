-- needs: marketed_lines
SELECT operator_id, uwi, date_key, sum(volume_boe) AS volume_boe
FROM marketed_lines WHERE date_key IS NOT NULL AND operator_id IS NOT NULL
GROUP BY operator_id, uwi, date_key HAVING sum(volume_boe) > 0
