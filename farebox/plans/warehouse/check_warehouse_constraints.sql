-- The only rules that a master can break: an agency without a name, and a mode name that is too long.
SELECT 'agencies' AS table_name, 'not_null' AS rule, 'agency' AS column_name, agency AS val, count(*) AS row_count
FROM ${surviving_agencies}
WHERE agency IS NULL
GROUP BY ALL
UNION ALL
SELECT 'modes', 'max_length', 'mode_name', min(three_mode), 1
FROM curated_master
GROUP BY three_mode[1]
HAVING length(rtrim(min(three_mode), ' ')) > 8
