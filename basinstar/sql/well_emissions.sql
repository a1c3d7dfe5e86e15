-- needs: direct_well_emissions, allocate_facility_emissions, unallocated_emissions
WITH rows AS (
  SELECT uwi, date_key, co2_tonnes, ch4_tonnes, 'declared' AS origin FROM direct_well_emissions
  UNION ALL
  SELECT uwi, date_key, sum(co2_tonnes), sum(ch4_tonnes), 'allocated' FROM allocate_facility_emissions GROUP BY uwi, date_key
  UNION ALL
  SELECT facility_id, date_key, co2_tonnes, ch4_tonnes, 'unallocated' FROM unallocated_emissions
)
SELECT uwi, date_key, sum(co2_tonnes) AS co2_tonnes, sum(ch4_tonnes) AS ch4_tonnes,
  sum(co2_tonnes) + 28 * sum(ch4_tonnes) AS co2eq_total, 'Scope1' AS scope,
  sum(CASE WHEN origin = 'declared' THEN co2_tonnes + 28 * ch4_tonnes ELSE 0 END) AS co2eq_declare_puits,
  sum(CASE WHEN origin = 'allocated' THEN co2_tonnes + 28 * ch4_tonnes ELSE 0 END) AS co2eq_reparti_installation,
  sum(CASE WHEN origin = 'unallocated' THEN co2_tonnes + 28 * ch4_tonnes ELSE 0 END) AS co2eq_hors_puits
FROM rows GROUP BY uwi, date_key
