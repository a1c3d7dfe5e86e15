-- needs: star_rows
WITH c AS (SELECT CAST(date_trunc('month', spud_date) AS DATE) AS spud_month, avg(production_cumulative_boe) AS cohort_avg
           FROM star_rows WHERE spud_date IS NOT NULL GROUP BY 1)
SELECT c.spud_month, c.cohort_avg,
  (SELECT avg(c2.cohort_avg) FROM c c2 WHERE c2.spud_month BETWEEN c.spud_month - INTERVAL 3 MONTH AND c.spud_month) AS rolling_avg
FROM c
