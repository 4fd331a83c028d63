-- Every row with its cleaned place.
SELECT ntd_id, agency, mode_code, tos, hq_city, hq_state,
       hq_city IS DISTINCT FROM raw_city OR hq_state IS DISTINCT FROM raw_state AS changed
FROM ${cleaned_master}
