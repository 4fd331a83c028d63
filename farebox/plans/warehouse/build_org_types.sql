-- The organization types, numbered by name.
SELECT row_number() OVER (ORDER BY organization_type) AS org_type_id, organization_type AS org_type
FROM curated_master
WHERE organization_type IS NOT NULL
GROUP BY organization_type
