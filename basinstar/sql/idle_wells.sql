-- needs: well_register, monthly_volumes, reporting_window
WITH latest AS (SELECT max(date_key) // 100 * 12 + max(date_key) % 100 AS month FROM reporting_window),
sales AS (SELECT upper(trim(uwi)) AS well, date_key, date_key // 100 * 12 + date_key % 100 AS month FROM monthly_volumes)
SELECT uwi, operator_name, region, (SELECT max(date_key) FROM sales WHERE well = upper(trim(uwi))) AS last_date_key,
  (SELECT month FROM latest) - (SELECT max(month) FROM sales WHERE well = upper(trim(uwi))) AS idle_months
FROM well_register
WHERE status = 'ACTIVE' AND upper(trim(uwi)) NOT IN (SELECT well FROM sales, latest WHERE sales.month > latest.month - 12)
