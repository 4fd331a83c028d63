-- Annual riders against the service area.
WITH stated AS (
    SELECT ntd_id AS agency_id,
           try_cast(regexp_extract(regexp_replace(COLUMNS('^service_area'), '[^0-9.+-]', '', 'g'),
                                   '^[+-]?[0-9]*\.?[0-9]+$') AS DOUBLE)
    FROM curated_master
), areas AS (
    SELECT agency_id,
           max(service_area_population) FILTER (service_area_population > 0) AS population,
           max(service_area_sq_miles) FILTER (service_area_sq_miles > 0) AS sq_miles
    FROM stated
    GROUP BY ALL
)
SELECT *, riders / population AS riders_per_capita, riders / sq_miles AS riders_per_sq_mile
FROM (SELECT agency_id, year, sum(riders) AS riders FROM ${agency_months} GROUP BY ALL) JOIN areas USING (agency_id)
