-- The violations of each rule.
WITH counts AS (
    SELECT (SELECT count(*) FROM ${surviving_agencies} WHERE agency IS NULL) AS agency_name,
           (SELECT count(DISTINCT three_mode) FROM curated_master
            WHERE length(rtrim(three_mode, ' ')) > 8) AS mode_length,
           count(*) FILTER (kind = 'amount') AS amount,
           count(*) FILTER (kind = 'miles') AS miles,
           count(*) FILTER (kind = 'riders') AS riders
    FROM ${number_cells}
    WHERE faulty
)
SELECT *, sum(violations) OVER () = 0 AS published
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violations)
