-- One row per payload element with trimmed keys; a key repeated after trimming keeps its last value.
WITH k AS (
  SELECT feed, seq, item_json, unnest(range(1, len(json_keys(item_json)) + 1)) AS i FROM price_feed_items
), kv AS (
  SELECT feed, seq, i, trim(json_keys(item_json)[i]) AS key,
    json_extract_string(item_json, '$."' || json_keys(item_json)[i] || '"') AS val
  FROM k
)
SELECT feed, seq,
  date_trunc('month', CAST(try_strptime(substr(arg_max(val, i) FILTER (WHERE key IN ('Date', 'd')), 1, 10), '%Y-%m-%d') AS DATE)) AS month,
  upper(trim(arg_max(val, i) FILTER (WHERE key = 'Type'))) AS type,
  try_cast(arg_max(val, i) FILTER (WHERE key = 'Value') AS DOUBLE) AS value,
  coalesce(trim(arg_max(val, i) FILTER (WHERE key = 'Unit')), '') AS unit,
  try_cast(nullif(trim(json_extract_string(arg_max(val, i) FILTER (WHERE key = 'FXUSDCAD'), '$.v')), '') AS DOUBLE) AS fx
FROM kv GROUP BY feed, seq
