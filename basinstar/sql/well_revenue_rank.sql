-- needs: fact_production, dim_well
WITH r AS (SELECT d.uwi, (SELECT sum(revenu_estime_cad) FROM fact_production f WHERE f.uwi = d.uwi) AS revenue FROM dim_well d)
SELECT uwi, revenue,
  CAST(CASE WHEN revenue IS NULL THEN 0 ELSE dense_rank() OVER (PARTITION BY revenue IS NULL ORDER BY revenue DESC) END AS BIGINT) AS rank
FROM r
