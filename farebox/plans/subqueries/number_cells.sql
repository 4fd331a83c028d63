-- Every fiscal-year and month cell of the master: its plain text, stripped and parsed.
WITH texts AS (
    SELECT row_no, ntd_id, mode_code, tos, state, mode_id,
           regexp_replace(
               CAST(COLUMNS('_fy$|^m_\d{1,2}_\d{4}$') AS VARCHAR),
               if(typeof(COLUMNS('_fy$|^m_\d{1,2}_\d{4}$')) = 'DOUBLE', '\.0$', '^$'), '')
    FROM ${master_rows}
), cells AS (
    SELECT *, CASE WHEN starts_with(column_name, 'm_') THEN 'riders'
                   WHEN column_name = 'passenger_miles_fy' THEN 'miles' ELSE 'amount' END AS kind
    FROM texts UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('_fy$|^m_\d')))
), stripped AS (
    SELECT *, CASE kind WHEN 'riders' THEN regexp_replace(raw_value, '[^0-9-]', '', 'g')
                        WHEN 'miles' THEN regexp_replace(raw_value, '[^0-9+-]', '', 'g')
                        ELSE regexp_replace(raw_value, '[^0-9.+-]', '', 'g') END AS stripped
    FROM cells
)
SELECT *, regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS well_formed,
       CAST(CASE WHEN NOT well_formed THEN NULL
                 WHEN kind != 'amount' THEN try_cast(stripped AS BIGINT)
                 WHEN starts_with(column_name, 'avg') THEN try_cast(stripped AS DECIMAL(10, 2))
                 ELSE try_cast(stripped AS DECIMAL(14, 2)) END AS DECIMAL(21, 2)) AS parsed,
       stripped != '' AND parsed IS NULL AS faulty
FROM stripped
