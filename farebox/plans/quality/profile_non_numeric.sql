-- The text columns that hold anything but plain numbers.
SELECT column_name,
       count(*) FILTER (NOT regexp_full_match(val, '[[:space:]]*[+-]?[0-9]+(\.[0-9]+)?[[:space:]]*')) AS bad_rows,
       count(*) AS total_checked,
       rank() OVER (ORDER BY bad_rows DESC) AS severity_rank
FROM ${text_cells}
GROUP BY column_name
HAVING bad_rows > 0
