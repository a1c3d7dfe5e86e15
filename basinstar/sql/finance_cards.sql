-- needs: fact_production
SELECT sum(revenu_estime_cad) AS revenue, sum(opex_cad) AS opex, sum(opex_cad) / nullif(sum(volume_boe), 0) AS opex_per_boe,
  (sum(revenu_estime_cad) - coalesce(sum(opex_cad), 0)) / nullif(sum(revenu_estime_cad), 0) AS operating_margin
FROM fact_production
