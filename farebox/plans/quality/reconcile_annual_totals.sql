-- The rows whose stated total for 2023 is not the sum of their months.
SELECT ntd_id, mode_code, tos,
       try_cast(regexp_extract(regexp_replace(total_2023, '[^0-9-]', '', 'g'), '^-?[0-9]+$') AS BIGINT) AS stated_total,
       coalesce(total, 0) AS month_sum, coalesce(cells, 0) AS months_present,
       stated_total - month_sum AS difference
FROM ${master_rows}
LEFT JOIN (SELECT row_no, sum(rider) AS total, count(*) AS cells FROM ${rider_cells} WHERE year = 2023 GROUP BY ALL)
    USING (row_no)
WHERE difference != 0
