-- The newest record of every report.
SELECT report_id, record_id, ntd_id, mode_code, tos, report_date, riders, vehicle_miles, vehicle_hours, updated_at
FROM ${current_records}
