-- Riders at four levels of detail.
SELECT bit_count(grouping(year, state, mode_id)) AS level, year, state, mode_id,
       sum(rider) AS riders, count(*) AS cells, count(DISTINCT ntd_id) AS agencies
FROM ${rider_cells}
GROUP BY ROLLUP (year, state, mode_id)
HAVING count(*) > 0
