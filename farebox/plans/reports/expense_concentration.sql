-- The agencies from the greatest expenses down.
SELECT *, row_number() OVER downward AS position, sum(expenses) OVER downward AS cumulative_expenses,
       cumulative_expenses / sum(expenses) OVER () AS cumulative_share
FROM (SELECT agency_id, sum(r.expenses) AS expenses
      FROM ${row_figures} r
      WHERE agency_id IS NOT NULL AND r.expenses > 0
      GROUP BY agency_id)
WINDOW downward AS (ORDER BY expenses DESC, agency_id)
