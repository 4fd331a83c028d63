-- The parsed fiscal-year figures of every master row, and its riders in that year.
SELECT row_no, ntd_id AS agency_id, mode_code, tos, mode_id,
       max(parsed) FILTER (column_name = 'avg_trip_length_fy') AS trip_length,
       max(parsed) FILTER (column_name = 'fares_fy') AS fares,
       max(parsed) FILTER (column_name = 'operating_expenses_fy') AS expenses,
       max(parsed) FILTER (column_name = 'avg_cost_per_trip_fy') AS trip_cost,
       max(parsed) FILTER (column_name = 'avg_fares_per_trip_fy') AS trip_fare,
       CAST(max(parsed) FILTER (kind = 'miles') AS BIGINT) AS miles,
       CAST(sum(parsed) FILTER (column_name ~ 'm_(0?[7-9]|1[0-2])_2023|m_0?[1-6]_2024') AS BIGINT) AS trips
FROM ${number_cells}
GROUP BY ALL
