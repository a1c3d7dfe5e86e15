-- needs: register_parsed
SELECT DISTINCT uwi, meridian, township, range, section, lsd, latitude, longitude, longitude_corrected, region, area
FROM register_parsed
