SELECT trim(ba_code) AS code, arg_max(trim(ba_name), row_no) AS name FROM operator_codes GROUP BY trim(ba_code)
