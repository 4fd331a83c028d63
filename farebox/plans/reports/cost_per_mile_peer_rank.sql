-- Every agency's cost per mile ranked within its mode.
SELECT *, count(*) OVER (PARTITION BY mode_code) AS peers,
       rank() OVER by_cost AS cost_rank, percent_rank() OVER by_cost AS percentile
FROM (SELECT agency_id, mode_code, CAST(sum(expenses) AS DOUBLE) / CAST(sum(miles) AS DOUBLE) AS cost_per_mile
      FROM ${row_figures}
      WHERE agency_id IS NOT NULL AND mode_code IS NOT NULL AND expenses > 0 AND miles > 0
      GROUP BY ALL)
WINDOW by_cost AS (PARTITION BY mode_code ORDER BY cost_per_mile)
