-- needs: price_observations
WITH oil AS (SELECT * FROM price_observations WHERE feed = 'oil' AND value IS NOT NULL),
gas AS (SELECT * FROM price_observations WHERE feed = 'gas' AND value IS NOT NULL)
SELECT 'oil' AS feed, 'no_usable_rows' AS problem, CAST(NULL AS INTEGER) AS seq FROM (SELECT count(*) AS n FROM oil) WHERE n = 0
UNION ALL SELECT 'oil', 'missing_series_WTI', NULL FROM (SELECT count(*) AS n FROM oil WHERE type = 'WTI') WHERE n = 0
UNION ALL SELECT 'oil', 'missing_series_WCS', NULL FROM (SELECT count(*) AS n FROM oil WHERE type = 'WCS') WHERE n = 0
UNION ALL SELECT 'gas', 'no_usable_rows', NULL FROM (SELECT count(*) AS n FROM gas) WHERE n = 0
UNION ALL SELECT 'gas', 'bad_unit', CAST(seq AS INTEGER) FROM gas WHERE unit <> '' AND NOT contains(unit, 'GJ')
