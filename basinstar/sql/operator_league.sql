-- needs: star_rows
SELECT operator_name, GROUPING(operator_name) = 1 AS is_total, sum(volume_boe) AS production_boe,
  CAST(count(DISTINCT uwi) AS BIGINT) AS producing_wells, sum(volume_boe) / nullif(count(DISTINCT uwi), 0) AS production_per_well
FROM star_rows GROUP BY ROLLUP (operator_name)
