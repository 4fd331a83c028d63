-- The month cells of calendar months that hold riders.
SELECT *, make_date(year, month, 1) AS day
FROM (SELECT * FROM ${month_cells} WHERE month BETWEEN 1 AND 12 AND rider IS NOT NULL OFFSET 0)
