-- Register lines split on tabs (the raw bytes read as escaped text), padded to 24 stripped fields; over-long lines dropped.
WITH s AS (
  SELECT line_no, string_split(CAST(line AS VARCHAR), '\x09') AS p FROM register_lines
), padded AS (
  SELECT line_no, list_transform(list_concat(p, list_transform(range(greatest(0, 24 - len(p))), lambda x: '')), lambda x: trim(x)) AS f
  FROM s WHERE len(p) <= 24
)
SELECT line_no, f[1] AS uwi_display, f[5] AS field_code, f[12] AS licensee_code, f[14] AS operator_code,
  f[15] AS fin_drl_date, f[20] AS mode_short_desc, f[21] AS type_short_desc
FROM padded
