-- needs: fact_production, dim_date
WITH a AS (SELECT max(date_key) AS k FROM dim_date),
r AS (SELECT f.volume_boe, f.date_key, ((a.k // 100) * 12 + a.k % 100) - ((f.date_key // 100) * 12 + f.date_key % 100) AS lag, a.k
      FROM fact_production f, a),
m AS (SELECT sum(volume_boe) AS p FROM fact_production WHERE date_key IS NOT NULL GROUP BY date_key),
t AS (SELECT sum(volume_boe) FILTER (WHERE date_key = k) AS last_month_production,
        sum(volume_boe) FILTER (WHERE lag BETWEEN 0 AND 11) AS t12, sum(volume_boe) FILTER (WHERE lag BETWEEN 12 AND 23) AS p12 FROM r)
SELECT last_month_production, t12 AS annual_run_rate, (coalesce(t12, 0) - p12) / nullif(p12, 0) AS yoy_trend,
  (SELECT stddev_pop(p) / nullif(avg(p), 0) FROM m) AS cv
FROM t
