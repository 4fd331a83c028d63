-- The stored types, then the new ones numbered by name.
SELECT org_type, org_type_id, org_type_id AS prior_id FROM stored_org_types
UNION ALL
SELECT name, row_number() OVER (ORDER BY name) + (SELECT coalesce(max(org_type_id), 0) FROM stored_org_types), NULL
FROM (SELECT organization_type AS name FROM curated_master EXCEPT SELECT org_type FROM stored_org_types)
WHERE name IS NOT NULL
