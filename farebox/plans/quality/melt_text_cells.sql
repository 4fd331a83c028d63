-- One row per non-null text cell.
SELECT * FROM ${text_cells}
