-- needs: star_rows
WITH rev AS (SELECT date_key, sum(revenu_estime_cad) AS revenue FROM star_rows GROUP BY date_key),
c AS (SELECT date_key, CAST(date_trunc('month', spud_date) AS DATE) AS spud_month, avg(production_cumulative_boe) AS cohort_avg
      FROM star_rows WHERE spud_date IS NOT NULL GROUP BY 1, 2),
l AS (SELECT date_key, max(spud_month) AS latest FROM c GROUP BY date_key),
roll AS (SELECT c.date_key, avg(c.cohort_avg) AS cohort_rolling FROM c JOIN l ON l.date_key IS NOT DISTINCT FROM c.date_key
         WHERE c.spud_month >= l.latest - INTERVAL 3 MONTH GROUP BY c.date_key)
SELECT rev.date_key, rev.revenue, roll.cohort_rolling FROM rev LEFT JOIN roll ON roll.date_key IS NOT DISTINCT FROM rev.date_key
