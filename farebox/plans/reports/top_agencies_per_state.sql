-- The five largest agencies of every state and year.
SELECT state, year, row_number() OVER (PARTITION BY state, year ORDER BY riders DESC, agency_id) AS position,
       agency_id, riders, riders / nullif(sum(riders) OVER (PARTITION BY state, year), 0) AS share
FROM (SELECT state, year, ntd_id AS agency_id, sum(rider) AS riders FROM ${rider_cells} GROUP BY ALL)
WHERE agency_id IS NOT NULL
QUALIFY position <= 5
