-- One row per master row and month column.
SELECT ntd_id AS agency_id, month, year, rider FROM ${month_cells}
