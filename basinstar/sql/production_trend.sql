-- needs: fact_production, dim_date
WITH m AS (SELECT date_key, sum(volume_boe) AS p, (date_key // 100) * 12 + date_key % 100 AS idx
           FROM fact_production WHERE date_key IS NOT NULL GROUP BY date_key),
c AS (SELECT date_key, (date_key // 100) * 12 + date_key % 100 AS idx FROM dim_date),
g AS (SELECT DISTINCT c.date_key, c.idx FROM m JOIN c ON c.idx BETWEEN m.idx AND m.idx + 2)
SELECT g.date_key, (SELECT p FROM m WHERE m.idx = g.idx) AS production_boe,
  (SELECT avg(p) FROM m WHERE m.idx BETWEEN g.idx - 2 AND g.idx) AS ma3
FROM g
