-- Every walk along earlier ids, one link at a time, until it ends or repeats an id.
WITH RECURSIVE links AS (
    SELECT ntd_id, min(nullif(prior_ntd_id, ntd_id)) AS prior FROM curated_master WHERE ntd_id IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT ntd_id AS agency_id, [ntd_id] AS path FROM links
    UNION ALL
    SELECT agency_id, list_append(path, prior) FROM walks JOIN links ON ntd_id = path[-1]
    WHERE NOT list_contains(path, prior)
)
SELECT agency_id, if(prior IS NULL, path[-1], NULL) AS origin_id, if(prior IS NULL, len(path) - 1, NULL) AS hops,
       prior IS NOT NULL AS cyclic
FROM (SELECT agency_id, arg_max(path, len(path)) AS path FROM walks GROUP BY ALL) LEFT JOIN links ON ntd_id = path[-1]
