-- Deliveries and their delays per day and mode.
SELECT CAST(updated_at AS DATE) AS event_day, mode_code, count(*) AS deliveries,
       count(*) FILTER (delay > 86400) AS late_deliveries, max(delay) AS max_delay_seconds
FROM (SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1e6) AS BIGINT) AS delay FROM feed_records)
GROUP BY ALL
