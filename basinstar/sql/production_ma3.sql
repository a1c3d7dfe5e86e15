-- needs: star_rows, dim_date
WITH m AS (SELECT region, date_key, sum(volume_boe) AS p, (date_key // 100) * 12 + date_key % 100 AS idx
           FROM star_rows WHERE date_key IS NOT NULL GROUP BY region, date_key),
c AS (SELECT date_key, (date_key // 100) * 12 + date_key % 100 AS idx FROM dim_date),
g AS (SELECT DISTINCT m.region, c.date_key, c.idx FROM m JOIN c ON c.idx BETWEEN m.idx AND m.idx + 2)
SELECT g.region, g.date_key,
  (SELECT p FROM m WHERE m.region IS NOT DISTINCT FROM g.region AND m.idx = g.idx) AS production_boe,
  (SELECT avg(p) FROM m WHERE m.region IS NOT DISTINCT FROM g.region AND m.idx BETWEEN g.idx - 2 AND g.idx) AS ma3
FROM g
