-- One row per agency.
SELECT agency_id, agency, city, state FROM ${surviving_agencies}
