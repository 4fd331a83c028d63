-- The master's agency totals, overridden by the feed's.
SELECT agency_id, year, month, coalesce(f.riders, m.riders) AS riders,
       CASE WHEN m.riders IS NULL THEN 'inserted' WHEN f.riders IS NULL THEN 'kept'
            WHEN m.riders = f.riders THEN 'unchanged' ELSE 'updated' END AS action
FROM ${agency_months} m FULL JOIN ${feed_months} f USING (agency_id, year, month)
