-- needs: register_fields
-- Display ids parsed into grid parts, with the 16-character key and the LSD-centre position.
WITH p AS (
  SELECT *,
    regexp_extract(uwi_display, '^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$', 1) AS exc,
    regexp_extract(uwi_display, '^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$', 2) AS lsd_s,
    regexp_extract(uwi_display, '^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$', 3) AS sec_s,
    regexp_extract(uwi_display, '^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$', 4) AS twp_s,
    regexp_extract(uwi_display, '^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$', 5) AS rge_s,
    regexp_extract(uwi_display, '^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$', 6) AS meridian,
    regexp_extract(uwi_display, '^(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)$', 7) AS event
  FROM register_fields
  WHERE regexp_full_match(uwi_display, '(\d{2})/(\d{2})-(\d{2})-(\d{3})-(\d{2})([WE]\d)/(\d+)')
), g AS (
  SELECT *,
    '1' || exc || lsd_s || sec_s || twp_s || rge_s || meridian || (CASE WHEN length(event) < 2 THEN lpad(event, 2, '0') ELSE event END) AS uwi,
    CAST(twp_s AS INTEGER) AS township, CAST(rge_s AS INTEGER) AS range, CAST(sec_s AS INTEGER) AS section, CAST(lsd_s AS INTEGER) AS lsd,
    CAST(sec_s AS INTEGER) - 1 AS s, CAST(lsd_s AS INTEGER) - 1 AS l
  FROM p
), c AS (
  SELECT *,
    floor(s / 6.0) AS rs, floor(l / 4.0) AS rl,
    CASE WHEN CAST(floor(s / 6.0) AS BIGINT) % 2 = 0 THEN 5 - ((s % 6) + 6) % 6 ELSE ((s % 6) + 6) % 6 END AS cs,
    CASE WHEN (CAST(floor(l / 4.0) AS BIGINT) % 2 + 2) % 2 = 0 THEN 3 - ((l % 4) + 4) % 4 ELSE ((l % 4) + 4) % 4 END AS cl
  FROM g
), pos AS (
  SELECT *,
    49.0 + (township - 1 + (rs + (rl + 0.5) / 4) / 6) * 6 / 69.0857 AS latitude,
    (cs + (cl + 0.5) / 4) / 6 AS west,
    CASE meridian WHEN 'W2' THEN -102.0 WHEN 'W3' THEN -106.0 WHEN 'W4' THEN -110.0 WHEN 'W5' THEN -114.0 WHEN 'W6' THEN -118.0 END AS base
  FROM c
)
SELECT *,
  base - (range - 1 + west) * 6 / (69.172 * cos(radians(latitude))) AS longitude,
  base - (range - 1 + (1 - west)) * 6 / (69.172 * cos(radians(latitude))) AS longitude_corrected,
  CASE WHEN meridian = 'W6' OR (meridian = 'W5' AND township >= 78) THEN 'Peace River'
       WHEN township >= 56 THEN 'Nord' WHEN township >= 31 THEN 'Central' ELSE 'Sud' END AS region,
  CASE meridian WHEN 'W2' THEN 'Est (W2)' WHEN 'W3' THEN 'Est (W3)' WHEN 'W4' THEN 'Plaines (W4)'
       WHEN 'W5' THEN 'Contreforts (W5)' WHEN 'W6' THEN 'Nord-Ouest (W6)' ELSE 'Inconnu' END AS area
FROM pos
