-- needs: monthly_volumes, well_register, incident_keys
WITH v AS (
  SELECT m.*,
    CASE WHEN m.product_type = 'GAS' THEN 4.5 ELSE 15.0 END AS rd,
    CASE WHEN m.product_type = 'GAS' THEN 1.5 ELSE 5.0 END AS rm,
    CASE WHEN m.date_key % 100 IN (1, 2, 3) THEN 1.15 ELSE 1.0 END AS winter,
    CASE WHEN i.uwi IS NOT NULL THEN 2.0 ELSE 1.0 END AS incident,
    make_date(CAST(m.date_key // 100 AS INTEGER), CAST(m.date_key % 100 AS INTEGER), 1) AS month_first,
    w.spud_date
  FROM monthly_volumes m
  LEFT JOIN incident_keys i ON i.uwi = m.uwi AND i.product_type = m.product_type
    AND i.production_month = strftime(make_date(CAST(m.date_key // 100 AS INTEGER), CAST(m.date_key % 100 AS INTEGER), 1), '%Y-%m')
  LEFT JOIN well_register w ON w.uwi = m.uwi
)
SELECT uwi, date_key, product_type,
  rd * volume_boe * winter * incident AS opex_forage,
  rm * volume_boe * winter * incident AS opex_maintenance,
  rd * volume_boe * winter * incident + rm * volume_boe * winter * incident AS opex_total,
  118184.0 * CASE WHEN coalesce(datediff('day', spud_date, month_first) / 365.25 < 3, false) THEN 2.5 ELSE 1.0 END AS capex,
  'CAD' AS devise
FROM v
