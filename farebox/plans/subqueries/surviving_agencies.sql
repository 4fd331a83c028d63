-- The first master row of every agency.
SELECT ntd_id AS agency_id, agency, hq_city AS city, hq_state AS state, state AS state_label
FROM ${master_rows}
WHERE ntd_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ntd_id
    ORDER BY starts_with(lower(service_status), 'active') IS NOT TRUE, agency, hq_city, hq_state) = 1
