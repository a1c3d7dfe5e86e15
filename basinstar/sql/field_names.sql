SELECT code, arg_max(name, row_no) AS name FROM (
  SELECT CASE WHEN length(trim(field_code)) < 4 THEN lpad(trim(field_code), 4, '0') ELSE trim(field_code) END AS code,
         trim(field_name) AS name, row_no FROM field_codes)
GROUP BY code
