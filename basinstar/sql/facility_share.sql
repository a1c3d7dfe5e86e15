-- needs: emitting_lines
SELECT list_sort(list(DISTINCT activity_type)) AS pathways, CAST(count(*) AS BIGINT) AS emitting_lines,
  CASE WHEN sum(volume_m3) <> 0 THEN sum(CASE WHEN NOT is_well THEN volume_m3 ELSE 0 END) / sum(volume_m3) END AS facility_share
FROM emitting_lines
