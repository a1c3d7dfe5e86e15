-- needs: clean_filings
SELECT CAST(row_number() OVER (ORDER BY volume_boe DESC, operator_id) AS INTEGER) AS rank, operator_id, volume_boe
FROM (SELECT operator_id, sum(volume_boe) AS volume_boe FROM clean_filings
      WHERE activity_type = 'PROD' AND operator_id IS NOT NULL GROUP BY operator_id)
ORDER BY rank LIMIT 10
