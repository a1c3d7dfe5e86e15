-- needs: clean_filings, well_register
WITH f AS (SELECT DISTINCT uwi FROM clean_filings WHERE uwi IS NOT NULL),
     r AS (SELECT DISTINCT uwi FROM well_register),
     c AS (SELECT count(*) AS n FROM f WHERE uwi IN (SELECT uwi FROM r))
SELECT CAST((SELECT count(*) FROM f) AS BIGINT) AS filed_ids, CAST((SELECT count(*) FROM r) AS BIGINT) AS register_ids,
  CAST((SELECT n FROM c) AS BIGINT) AS common_ids,
  CASE WHEN (SELECT count(*) FROM f) > 0 THEN 100.0 * (SELECT n FROM c) / (SELECT count(*) FROM f) ELSE 0.0 END AS coverage_pct,
  (CASE WHEN (SELECT count(*) FROM f) > 0 THEN 100.0 * (SELECT n FROM c) / (SELECT count(*) FROM f) ELSE 0.0 END) < 70 AS warning
