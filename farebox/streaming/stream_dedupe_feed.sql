-- Every record once.
SELECT DISTINCT * FROM feed_records
