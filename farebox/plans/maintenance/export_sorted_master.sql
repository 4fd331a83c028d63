-- The rows in export order.
SELECT row_number() OVER (ORDER BY ntd_id, priority, agency, hq_city, hq_state, mode_code, tos) AS position, *
FROM (SELECT ntd_id, if(starts_with(lower(service_status), 'active'), 0, 1) AS priority,
             agency, hq_city, hq_state, mode_code, tos
      FROM curated_master)
