-- needs: price_observations, reporting_window
WITH oil AS (
  SELECT month,
    arg_max(value, seq) FILTER (WHERE type = 'WTI') AS wti, arg_max(value, seq) FILTER (WHERE type = 'WCS') AS wcs
  FROM price_observations WHERE feed = 'oil' AND value IS NOT NULL AND month IS NOT NULL GROUP BY month
), gas AS (
  SELECT month, arg_max(value, seq) AS gas FROM price_observations
  WHERE feed = 'gas' AND value IS NOT NULL AND month IS NOT NULL GROUP BY month
), fx AS (
  SELECT month, avg(fx) AS fx FROM price_observations WHERE feed = 'fx' AND fx IS NOT NULL AND month IS NOT NULL GROUP BY month
), g AS (
  SELECT w.date, w.date_key, year(w.date) * 12 + month(w.date) AS idx, oil.wti, oil.wcs, gas.gas, fx.fx
  FROM reporting_window w LEFT JOIN oil ON oil.month = w.date LEFT JOIN gas ON gas.month = w.date LEFT JOIN fx ON fx.month = w.date
), n AS (
  SELECT *,
    last_value(wti IGNORE NULLS) OVER a AS wti_pv, last_value(CASE WHEN wti IS NOT NULL THEN idx END IGNORE NULLS) OVER a AS wti_pi,
    first_value(wti IGNORE NULLS) OVER b AS wti_nv, first_value(CASE WHEN wti IS NOT NULL THEN idx END IGNORE NULLS) OVER b AS wti_ni,
    last_value(wcs IGNORE NULLS) OVER a AS wcs_pv, last_value(CASE WHEN wcs IS NOT NULL THEN idx END IGNORE NULLS) OVER a AS wcs_pi,
    first_value(wcs IGNORE NULLS) OVER b AS wcs_nv, first_value(CASE WHEN wcs IS NOT NULL THEN idx END IGNORE NULLS) OVER b AS wcs_ni,
    coalesce(last_value(fx IGNORE NULLS) OVER a, first_value(fx IGNORE NULLS) OVER b) AS fx_f,
    coalesce(last_value(gas IGNORE NULLS) OVER a, first_value(gas IGNORE NULLS) OVER b) AS gas_f
  FROM g
  WINDOW a AS (ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (ORDER BY idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), f AS (
  SELECT *,
    CASE WHEN wti IS NOT NULL THEN wti WHEN wti_pv IS NOT NULL AND wti_nv IS NOT NULL
         THEN wti_pv + (wti_nv - wti_pv) * (idx - wti_pi) / (wti_ni - wti_pi) ELSE coalesce(wti_pv, wti_nv) END AS wti_usd,
    CASE WHEN wcs IS NOT NULL THEN wcs WHEN wcs_pv IS NOT NULL AND wcs_nv IS NOT NULL
         THEN wcs_pv + (wcs_nv - wcs_pv) * (idx - wcs_pi) / (wcs_ni - wcs_pi) ELSE coalesce(wcs_pv, wcs_nv) END AS wcs_usd
  FROM n
)
SELECT date_key, date, wti_usd, wcs_usd, fx_f AS taux_usdcad, wcs_usd * fx_f AS wcs_cad, gas_f AS gaz_cad_gj,
  gas IS NULL AS gaz_prix_reporte
FROM f
