-- Both totals of every agency in the months that both sources cover.
WITH m AS ${agency_months}, f AS ${feed_months}
SELECT agency_id, year, month, m.riders AS master_riders, f.riders AS feed_riders,
       f.riders - m.riders AS difference,
       CASE WHEN difference = 0 THEN 'equal' WHEN difference != 0 THEN 'different'
            WHEN m.riders IS NULL THEN 'feed_only' ELSE 'master_only' END AS verdict
FROM m FULL JOIN f USING (agency_id, year, month)
WHERE (year, month) IN (SELECT year, month FROM m INTERSECT SELECT year, month FROM f)
