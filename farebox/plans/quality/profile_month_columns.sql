-- What the cells of every month column hold.
SELECT column_name, count(parsed) AS counted_cells, count(*) FILTER (parsed = 0) AS zero_cells,
       count(*) - count(raw_value) AS null_cells, count(raw_value) - count(parsed) AS unusable_cells
FROM ${number_cells}
WHERE kind = 'riders'
GROUP BY column_name
