-- The stored agencies with the type ids that their master rows vote for.
WITH winners AS (
    SELECT ntd_id AS agency_id, org_type_id AS winner
    FROM curated_master JOIN stored_org_types ON org_type = organization_type
    GROUP BY ntd_id, org_type_id
    QUALIFY row_number() OVER (PARTITION BY ntd_id ORDER BY count(*) DESC, org_type_id) = 1
)
SELECT agency_id, agency, city, state, coalesce(winner, a.org_type_id) AS org_type_id,
       a.org_type_id AS prior_org_type_id, winner IS NOT NULL AS matched
FROM stored_agencies a LEFT JOIN winners USING (agency_id)
