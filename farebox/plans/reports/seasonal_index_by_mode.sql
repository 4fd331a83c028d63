-- The months of every mode, over rows that report a whole year.
WITH complete AS (
    SELECT * FROM ${rider_cells} QUALIFY count(DISTINCT month) OVER (PARTITION BY row_no, year) = 12
)
SELECT *, 12 * riders / nullif(sum(riders) OVER (PARTITION BY mode_code), 0) AS seasonal_index
FROM (SELECT mode_code, month, count(DISTINCT (row_no, year)) AS row_years, sum(rider) AS riders
      FROM complete
      WHERE mode_code IS NOT NULL
      GROUP BY ALL)
