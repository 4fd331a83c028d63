-- Every agency with the sums of its rows that state both fares and expenses.
SELECT agency_id, agency, org_type,
       '$' || format('{:,.2f}', earned) AS fares, '$' || format('{:,.2f}', spent) AS expenses,
       earned / nullif(spent, 0) AS cost_recovery_ratio
FROM ${surviving_agencies}
LEFT JOIN ${agency_types} USING (agency_id)
LEFT JOIN (SELECT agency_id, sum(fares) AS earned, sum(expenses) AS spent
           FROM ${row_figures}
           WHERE fares IS NOT NULL AND expenses IS NOT NULL
           GROUP BY agency_id) USING (agency_id)
