-- The statistics of every master column.
SELECT column_name, count(*) AS row_count, count(*) - count(cell.text) AS null_count,
       max(length(cell.text)) FILTER (cell.is_text) AS max_length,
       min(nullif(try_cast(cell.text AS DOUBLE), 'nan')) FILTER (NOT cell.is_text) AS min_value,
       max(nullif(try_cast(cell.text AS DOUBLE), 'nan')) FILTER (NOT cell.is_text) AS max_value
FROM (SELECT {'text': CAST(COLUMNS(*) AS VARCHAR), 'is_text': typeof(COLUMNS(*)) = 'VARCHAR'} FROM curated_master)
UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
