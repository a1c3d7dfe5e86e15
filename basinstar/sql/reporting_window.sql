-- needs: clean_filings
WITH b AS (
  SELECT coalesce(min(date), DATE '{first_month}') AS lo,
         CASE WHEN min(date) IS NULL THEN DATE '{last_month}' ELSE max(date) END AS hi
  FROM clean_filings
)
SELECT CAST(d AS DATE) AS date, CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key,
  strftime(d, '%Y-%m') IN ({window}) AS in_file_window
FROM b, unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(d)
