-- The master with city and state normalized, and their values before.
SELECT * REPLACE (upper(replace(trim(hq_city, ' '), 'ß', 'SS')) AS hq_city,
                  upper(replace(trim(hq_state, ' '), 'ß', 'SS')) AS hq_state),
       m.hq_city AS raw_city, m.hq_state AS raw_state
FROM curated_master m
