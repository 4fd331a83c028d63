-- The distinct places, parsed and numbered.
SELECT row_number() OVER (ORDER BY city, state, sa_sq_miles, sa_population) AS location_id, *
FROM (SELECT city, state,
             try_cast(regexp_extract(miles, '^[+-]?[0-9]*\.?[0-9]+$') AS DECIMAL(38, 10)) AS sa_sq_miles,
             try_cast(regexp_extract(people, '^[+-]?[0-9]*\.?[0-9]+$') AS DECIMAL(38, 10)) AS sa_population
      FROM ${distinct_places})
