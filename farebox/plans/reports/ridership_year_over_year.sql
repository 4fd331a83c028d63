-- Every agency month beside the one a year before.
WITH totals AS ${agency_months}
SELECT t.agency_id, t.year, t.month, t.riders, p.riders AS prior_riders,
       if(p.riders > 0, (t.riders - p.riders) / p.riders, NULL) AS growth
FROM totals t LEFT JOIN totals p ON p.agency_id = t.agency_id AND p.month = t.month AND p.year = t.year - 1
