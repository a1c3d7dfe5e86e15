-- needs: register_parsed, operator_names, field_names
SELECT r.line_no, r.uwi, coalesce(o1.name, o2.name) AS operator_name, r.area, r.region, f.name AS field,
  nullif(r.type_short_desc, 'N/A') AS well_type,
  coalesce(CASE r.mode_short_desc WHEN 'FLOW' THEN 'ACTIVE' WHEN 'PUMP' THEN 'ACTIVE' WHEN 'GASLFT' THEN 'ACTIVE'
    WHEN 'SUSP' THEN 'SUSPENDED' WHEN 'ABD' THEN 'ABANDONED' WHEN 'ABZONE' THEN 'ABANDONED' WHEN 'ABRENT' THEN 'ABANDONED'
    WHEN 'ABDWHP' THEN 'ABANDONED' WHEN 'J&A' THEN 'ABANDONED' END, nullif(r.mode_short_desc, 'N/A')) AS status,
  CASE WHEN CAST(try_strptime(r.fin_drl_date, '%Y%m%d') AS DATE) >= DATE '1900-01-01'
       THEN CAST(try_strptime(r.fin_drl_date, '%Y%m%d') AS DATE) END AS spud_date,
  r.latitude, r.longitude
FROM register_parsed r
LEFT JOIN operator_names o1 ON o1.code = CASE WHEN length(r.operator_code) >= 4 THEN substr(r.operator_code, 1, 4) END
LEFT JOIN operator_names o2 ON o2.code = substr(r.licensee_code, 1, 4)
LEFT JOIN field_names f ON f.code = CASE WHEN length(r.field_code) < 4 THEN lpad(r.field_code, 4, '0') ELSE r.field_code END
WHERE regexp_full_match(r.uwi, '1[A-Z0-9]{15}')
  AND r.latitude BETWEEN 48.9 AND 60.1 AND r.longitude BETWEEN -120.2 AND -109.8
