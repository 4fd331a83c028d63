-- Every month from a service's first total to its last.
WITH totals AS ${service_months}, calendar AS (
    SELECT ntd_id, mode_code, tos, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH)) AS DATE) AS day
    FROM totals
    GROUP BY ntd_id, mode_code, tos
), neighbors AS (
    SELECT c.*, a.riders AS a, b.riders AS b, datediff('month', a.day, c.day) AS i, datediff('month', c.day, b.day) AS j
    FROM calendar c
    ASOF JOIN totals a ON a.ntd_id = c.ntd_id AND a.mode_code = c.mode_code AND a.tos = c.tos AND c.day >= a.day
    ASOF JOIN totals b ON b.ntd_id = c.ntd_id AND b.mode_code = c.mode_code AND b.tos = c.tos AND c.day <= b.day
)
SELECT ntd_id, mode_code, tos, year(day) AS year, month(day) AS month,
       if(i = 0, a, (a * j + b * i) / (i + j)) AS riders, i > 0 AS estimated
FROM neighbors
