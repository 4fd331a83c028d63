-- The cells that cannot be converted.
SELECT ntd_id, mode_code, tos, column_name, raw_value, if(well_formed, 'overflow', 'malformed') AS reason
FROM ${number_cells}
WHERE faulty
