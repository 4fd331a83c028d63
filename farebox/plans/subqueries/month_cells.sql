-- Every month cell with its period and riders, nulls and adjustment periods included.
SELECT row_no, ntd_id, mode_code, tos, state, mode_id,
       CAST(split_part(column_name, '_', 3) AS INT) AS year,
       CAST(split_part(column_name, '_', 2) AS INT) AS month,
       CAST(parsed AS BIGINT) AS rider
FROM ${number_cells}
WHERE kind = 'riders'
