-- needs: star_rows, dim_date
WITH a AS (SELECT max(date_key) AS k FROM dim_date),
r AS (SELECT s.region, s.volume_boe,
        ((a.k // 100) * 12 + a.k % 100) - ((s.date_key // 100) * 12 + s.date_key % 100) AS lag FROM star_rows s, a),
t AS (SELECT region, sum(volume_boe) FILTER (WHERE lag BETWEEN 0 AND 11) AS trailing_12m,
        sum(volume_boe) FILTER (WHERE lag BETWEEN 12 AND 23) AS prior_12m FROM r GROUP BY region)
SELECT region, trailing_12m, prior_12m, trailing_12m AS annual_run_rate,
  (coalesce(trailing_12m, 0) - prior_12m) / nullif(prior_12m, 0) AS yoy_trend
FROM t
