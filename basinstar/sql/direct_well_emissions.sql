-- needs: emitting_lines
SELECT uwi, date_key, sum(co2_tonnes) AS co2_tonnes, sum(ch4_tonnes) AS ch4_tonnes
FROM emitting_lines WHERE is_well GROUP BY uwi, date_key
