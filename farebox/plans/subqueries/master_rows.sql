-- The master with a number for each row, and state and mode as reports label them.
SELECT *, row_number() OVER () AS row_no,
       coalesce(nullif(upper(replace(trim(hq_state, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS state,
       coalesce(nullif(three_mode[1], ''), '?') AS mode_id
FROM curated_master
