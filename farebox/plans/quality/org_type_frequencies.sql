-- Every typed row with the support for its type.
SELECT *, freq < max(freq) OVER (PARTITION BY agency_id) AS outvoted
FROM (SELECT ntd_id AS agency_id, mode_code, tos, organization_type AS org_type,
             count(*) OVER (PARTITION BY ntd_id, organization_type) AS freq,
             count(*) OVER (PARTITION BY ntd_id) AS agency_rows
      FROM curated_master
      WHERE ntd_id IS NOT NULL AND organization_type IS NOT NULL)
