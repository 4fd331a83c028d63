-- The keys without a parent.
SELECT child_table, ntd_id AS orphan_key, count(*) AS child_rows
FROM (SELECT 'curated_master' AS child_table, ntd_id FROM curated_master
      UNION ALL
      SELECT 'feed_records', ntd_id FROM feed_records)
WHERE ntd_id IS NOT NULL AND ntd_id NOT IN (SELECT agency_id FROM stored_agencies)
GROUP BY ALL
UNION ALL
SELECT 'stored_agencies', org_type_id, count(*)
FROM stored_agencies
WHERE org_type_id IS NOT NULL AND org_type_id NOT IN (SELECT org_type_id FROM stored_org_types)
GROUP BY ALL
