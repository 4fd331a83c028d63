-- The rows of every table and of the view.
SELECT * FROM ${table_sizes}
UNION ALL
SELECT 'costs_and_trips_metrics', count(ntd_id) FROM curated_master
