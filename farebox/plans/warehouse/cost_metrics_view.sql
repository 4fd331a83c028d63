-- The figures of every row that has an agency, with ratios and formatted amounts.
SELECT agency_id, trip_length AS avg_trip_length_fy, fares AS fares_fy, expenses AS ops_exps_fy,
       trip_cost AS avg_cost_per_trip_fy, trip_fare AS avg_fares_per_trip_fy, miles AS rider_miles_fy,
       fares / nullif(expenses, 0) AS cost_recovery_ratio,
       fares / nullif(miles, 0) AS fare_per_mile,
       expenses / nullif(miles, 0) AS cost_per_mile,
       trip_cost - trip_fare AS avg_net_cost_per_trip,
       '$' || format('{:,.2f}', fares) AS fares_fy_fmt,
       '$' || format('{:,.2f}', expenses) AS ops_exps_fy_fmt,
       '$' || format('{:,.2f}', trip_cost) AS avg_cost_per_trip_fy_fmt,
       '$' || format('{:,.2f}', trip_fare) AS avg_fares_per_trip_fy_fmt
FROM ${row_figures}
WHERE agency_id IS NOT NULL
