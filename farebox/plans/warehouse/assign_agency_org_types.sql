-- Every agency with its most frequent type.
SELECT agency_id, agency, city, state,
       (SELECT nullif(count(DISTINCT organization_type), 0) FROM curated_master
        WHERE organization_type <= org_type) AS org_type_id,
       org_type, coalesce(freq, 0) AS freq
FROM ${surviving_agencies} LEFT JOIN ${agency_types} USING (agency_id)
