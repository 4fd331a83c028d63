-- The rows whose stripped service area is not a number.
SELECT ntd_id,
       regexp_replace(service_area_sq_miles, '[^0-9.+-]', '', 'g') AS miles_raw,
       regexp_replace(service_area_population, '[^0-9.+-]', '', 'g') AS pop_raw
FROM curated_master
WHERE NOT list_bool_and([regexp_full_match(raw, '([+-]?[0-9]*\.?[0-9]+)?') FOR raw IN [miles_raw, pop_raw]])
