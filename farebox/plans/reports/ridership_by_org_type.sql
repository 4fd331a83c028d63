-- Annual riders by type and home state.
SELECT org_type, state_label AS state, year, sum(riders) AS riders, count(DISTINCT agency_id) AS agencies
FROM ${agency_months} JOIN ${surviving_agencies} USING (agency_id) LEFT JOIN ${agency_types} USING (agency_id)
GROUP BY org_type, state_label, year
