-- One row per type-of-service code.
SELECT tos AS tos_id,
       CASE right(tos, 2)
           WHEN 'DO' THEN 'Directly Operated (DO)'
           WHEN 'PT' THEN 'Purchased Transportation — General (PT)'
           WHEN 'TX' THEN 'Purchased Transportation – Taxi (TX)'
           WHEN 'TN' THEN 'Purchased Transportation — Transportation Network Company (TN)'
       END AS tos_name
FROM curated_master
WHERE tos IS NOT NULL
GROUP BY tos
