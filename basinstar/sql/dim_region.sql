-- needs: dim_well, fact_monthly_kpis
SELECT region FROM dim_well UNION SELECT region FROM fact_monthly_kpis
