-- The most frequent organization type of every agency that has one.
SELECT ntd_id AS agency_id, organization_type AS org_type, count(*) AS freq
FROM curated_master
WHERE ntd_id IS NOT NULL AND organization_type IS NOT NULL
GROUP BY ntd_id, organization_type
QUALIFY row_number() OVER (PARTITION BY ntd_id ORDER BY freq DESC, organization_type) = 1
