-- needs: star_rows
WITH r AS (SELECT region, sum(opex_cad) AS opex FROM star_rows GROUP BY region),
o AS (SELECT CAST(row_number() OVER (ORDER BY opex DESC NULLS LAST, region ASC NULLS LAST) AS INTEGER) AS position, region, opex FROM r)
SELECT position, region, opex,
  coalesce(sum(opex) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start,
  coalesce(sum(opex) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + opex AS finish
FROM o
UNION ALL
SELECT CAST(count(*) + 1 AS INTEGER), 'Total', sum(opex), 0.0, sum(opex) FROM r
