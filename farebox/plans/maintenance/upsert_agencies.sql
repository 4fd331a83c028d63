-- The stored agencies merged with the named agencies of the master.
SELECT agency_id, coalesce(n.agency, s.agency) AS agency,
       if(n.agency IS NULL, s.city, n.city) AS city, if(n.agency IS NULL, s.state, n.state) AS state, org_type_id,
       CASE WHEN s.agency IS NULL THEN 'inserted' WHEN n.agency IS NULL THEN 'kept'
            WHEN [s.agency, s.city, s.state] IS DISTINCT FROM [n.agency, n.city, n.state] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored_agencies s
FULL JOIN (SELECT * FROM ${surviving_agencies} WHERE agency IS NOT NULL) n USING (agency_id)
