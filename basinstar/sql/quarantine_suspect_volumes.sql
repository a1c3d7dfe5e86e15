-- needs: clean_filings
WITH judged AS (
  SELECT * EXCLUDE (well), median(volume_brut) OVER w AS usual_volume, count(*) OVER w AS lines
  FROM (SELECT operator_id, uwi, date, date_key, product_type, activity_type, volume_brut, volume_boe, upper(trim(uwi)) AS well FROM clean_filings
        WHERE activity_type = 'PROD' AND product_type <> 'WATER' AND volume_brut > 0)
  WINDOW w AS (PARTITION BY well, product_type)
)
SELECT * EXCLUDE (lines), volume_brut / usual_volume AS ratio FROM judged
WHERE lines >= 6 AND (volume_brut / usual_volume >= 10 - 1e-8 OR volume_brut / usual_volume <= 0.1 + 1e-10)
