-- The non-null cells of all text columns of the master.
SELECT row_id AS ntd_id, column_name, val
FROM (SELECT ntd_id AS row_id, if(typeof(COLUMNS(*)) = 'VARCHAR', CAST(COLUMNS(*) AS VARCHAR), NULL)
      FROM curated_master)
UNPIVOT (val FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
