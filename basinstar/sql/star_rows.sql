-- needs: fact_production, dim_well
SELECT f.*, d.region, d.operator_name, d.status, d.spud_date FROM fact_production f LEFT JOIN dim_well d ON d.uwi = f.uwi
