-- The rows that lack a key or name.
SELECT ntd_id, agency, organization_type, three_mode, tos,
       concat_ws(',', if(ntd_id IS NULL, 'ntd_id', NULL), if(agency IS NULL, 'agency', NULL),
                 if(organization_type IS NULL, 'organization_type', NULL),
                 if(three_mode IS NULL, 'three_mode', NULL), if(tos IS NULL, 'tos', NULL)) AS null_columns
FROM curated_master
WHERE null_columns != ''
