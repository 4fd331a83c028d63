-- The runs of equal names of every agency.
WITH versions AS (
    SELECT DISTINCT ntd_id AS agency_id, upper(replace(trim(agency, ' '), 'ß', 'SS')) AS agency, updated_at, record_id
    FROM feed_records
    WHERE ntd_id IS NOT NULL AND agency IS NOT NULL
), flagged AS (
    SELECT *, agency IS DISTINCT FROM lag(agency) OVER in_time AS renamed
    FROM versions WINDOW in_time AS (PARTITION BY agency_id ORDER BY updated_at, record_id)
), runs AS (
    SELECT agency_id, version_no, agency, min(updated_at) AS valid_from, count(*) AS records
    FROM (SELECT *, count_if(renamed) OVER (PARTITION BY agency_id ORDER BY updated_at, record_id) AS version_no
          FROM flagged)
    GROUP BY ALL
)
SELECT agency_id, version_no, agency, valid_from,
       lead(valid_from) OVER (PARTITION BY agency_id ORDER BY version_no) AS valid_to, records
FROM runs
