-- The months far from their service's median that year.
WITH centered AS (
    SELECT *, median(riders) OVER service_year AS median_riders
    FROM ${service_months}
    WINDOW service_year AS (PARTITION BY ntd_id, mode_code, tos, year)
    QUALIFY count(*) OVER service_year >= 6
)
SELECT ntd_id, mode_code, tos, year, month, riders, median_riders,
       median(abs(riders - median_riders)) OVER (PARTITION BY ntd_id, mode_code, tos, year) AS mad,
       (riders - median_riders) / mad AS score
FROM centered
QUALIFY mad > 0 AND abs(riders - median_riders) > 5 * mad
