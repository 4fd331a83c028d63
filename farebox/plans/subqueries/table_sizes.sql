-- The number of rows that each warehouse table must have.
UNPIVOT (
    SELECT count(DISTINCT ntd_id) AS agencies,
           count(DISTINCT organization_type) AS org_types,
           count(DISTINCT nullif(three_mode[1], '')) AS modes,
           count(DISTINCT tos) AS types_of_service,
           (SELECT count(*) FROM ${distinct_places}) AS locations,
           count(*) AS ridership,
           (SELECT count(*) FROM ${month_cells}) AS ridership_unpivoted,
           count(ntd_id) AS costs_and_trips
    FROM curated_master)
ON COLUMNS(*) INTO NAME table_name VALUE row_count
