-- Every agency's subsidy and riders in the fiscal year.
SELECT agency_id, count(expenses - fares) AS cost_rows, sum(expenses - fares) AS subsidy, sum(trips) AS riders,
       if(riders > 0, subsidy / riders, NULL) AS subsidy_per_rider
FROM ${row_figures}
WHERE agency_id IS NOT NULL
GROUP BY agency_id
