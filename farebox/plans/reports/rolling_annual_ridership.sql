-- Every agency month with the eleven before it.
WITH totals AS ${agency_months}
SELECT t.agency_id, t.year, t.month, t.riders, sum(p.riders) AS trailing_riders, count(*) AS trailing_months,
       sum(p.riders) FILTER (p.year = t.year) AS year_to_date
FROM totals t JOIN totals p ON p.agency_id = t.agency_id AND datediff('month', p.day, t.day) BETWEEN 0 AND 11
GROUP BY ALL
