-- The verdict on every record.
SELECT record_id, ntd_id, riders, a.agency AS stored_agency, org_type,
       CASE WHEN ntd_id IS NULL THEN 'no_agency' WHEN agency_id IS NULL THEN 'unknown_agency'
            WHEN report_date IS NULL THEN 'no_date' WHEN riders IS NULL OR riders < 0 THEN 'bad_riders'
            ELSE 'ok' END AS verdict
FROM feed_records LEFT JOIN stored_agencies a ON agency_id = ntd_id LEFT JOIN stored_org_types USING (org_type_id)
