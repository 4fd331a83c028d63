-- The values that are too long.
SELECT column_name, val, length(rtrim(val, ' ')) AS text_length,
       CASE column_name WHEN 'three_mode' THEN 8 WHEN 'mode_code' THEN 2 WHEN 'hq_state' THEN 2 END AS max_length,
       count(*) AS row_count
FROM ${text_cells}
WHERE text_length > max_length
GROUP BY ALL
