-- needs: fact_production, well_costs
WITH months AS (
  SELECT uwi, date_key, sum(coalesce(revenu_estime_cad, 0)) AS revenue, sum(coalesce(opex_cad, 0)) AS opex
  FROM fact_production WHERE date_key IS NOT NULL GROUP BY uwi, date_key
),
firsts AS (SELECT uwi, min(date_key) AS first_date_key, arg_min(capex, date_key) AS capex FROM well_costs GROUP BY uwi),
ends AS (
  SELECT f.uwi, m.date_key, (SELECT sum(p.revenue - p.opex) FROM months p WHERE p.uwi = f.uwi AND p.date_key <= m.date_key) AS earned
  FROM firsts f JOIN months m ON m.uwi = f.uwi AND m.date_key >= f.first_date_key
)
SELECT f.uwi, f.first_date_key, (SELECT sum(revenue) FROM months m WHERE m.uwi = f.uwi) AS revenue,
  (SELECT sum(opex) FROM months m WHERE m.uwi = f.uwi) AS opex, f.capex,
  (SELECT sum(revenue - opex) FROM months m WHERE m.uwi = f.uwi) - f.capex AS net_cash,
  (SELECT min(date_key) FROM ends e WHERE e.uwi = f.uwi AND e.earned >= f.capex) AS payout_date_key
FROM firsts f
