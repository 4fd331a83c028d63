-- The service keys that repeat or hold a null.
SELECT ntd_id, mode_code, tos,
       if(ntd_id IS NULL OR mode_code IS NULL OR tos IS NULL, 'null_key', 'duplicate') AS violation,
       count(*) AS row_count, count(DISTINCT m) AS distinct_rows
FROM curated_master m
GROUP BY ntd_id, mode_code, tos
HAVING violation = 'null_key' OR row_count > 1
