-- The distinct cleaned places with their stripped service areas.
SELECT nullif(hq_city, '') AS city, nullif(hq_state, '') AS state,
       regexp_replace(service_area_sq_miles, '[^0-9.+-]', '', 'g') AS miles,
       regexp_replace(service_area_population, '[^0-9.+-]', '', 'g') AS people
FROM ${cleaned_master}
GROUP BY ALL
