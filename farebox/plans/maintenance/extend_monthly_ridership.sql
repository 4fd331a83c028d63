-- The periods of a fact that starts out empty.
SELECT year, month, 1 AS load_no, count(*) AS fact_rows, count(rider) AS filled_rows, sum(rider) AS riders
FROM ${month_cells}
GROUP BY year, month
