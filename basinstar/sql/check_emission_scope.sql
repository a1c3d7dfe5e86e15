-- needs: well_emissions, fact_production
WITH o AS (SELECT coalesce(sum(co2eq_total), 0) AS orphan FROM well_emissions e
           WHERE length(uwi) = 16 AND NOT EXISTS (SELECT 1 FROM fact_production f WHERE f.uwi = e.uwi AND f.date_key = e.date_key)),
t AS (SELECT sum(co2eq_total) AS total FROM well_emissions)
SELECT orphan AS co2eq_outside_production, total AS co2eq_total, orphan / nullif(total, 0) AS share FROM o, t
WHERE orphan / nullif(total, 0) > 0.01
