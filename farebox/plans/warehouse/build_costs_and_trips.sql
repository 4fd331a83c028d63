-- The figures of every row that has an agency.
SELECT agency_id, trip_length AS avg_trip_length_fy, fares AS fares_fy, expenses AS ops_exps_fy,
       trip_cost AS avg_cost_per_trip_fy, trip_fare AS avg_fares_per_trip_fy, miles AS rider_miles_fy
FROM ${row_figures}
WHERE agency_id IS NOT NULL
