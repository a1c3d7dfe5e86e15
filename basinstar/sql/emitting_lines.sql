-- needs: clean_filings
SELECT operator_id, uwi, date_key, activity_type, volume_m3,
  volume_m3 * (CASE activity_type WHEN 'FUEL' THEN 1.916 WHEN 'VENT' THEN 0.018393 WHEN 'FLARE' THEN 1.87768 END)::DOUBLE / 1000 AS co2_tonnes,
  volume_m3 * (CASE activity_type WHEN 'FUEL' THEN 0.000037 WHEN 'VENT' THEN 0.54272 WHEN 'FLARE' THEN 0.0108544 END)::DOUBLE / 1000 AS ch4_tonnes,
  length(uwi) = 16 AS is_well
FROM (SELECT *, volume_brut * 1000.0 AS volume_m3 FROM clean_filings
      WHERE product_type = 'GAS' AND activity_type IN ('FUEL', 'VENT', 'FLARE')
        AND uwi IS NOT NULL AND operator_id IS NOT NULL AND date_key IS NOT NULL)
WHERE volume_m3 > 0
