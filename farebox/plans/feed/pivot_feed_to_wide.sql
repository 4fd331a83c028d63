-- One row per service, with a column per month.
SELECT ntd_id, mode_code, tos,
       sum(riders) FILTER (year = 2024 AND month = 7) AS m_7_2024,
       sum(riders) FILTER (year = 2024 AND month = 8) AS m_8_2024,
       sum(riders) FILTER (year = 2024 AND month = 9) AS m_9_2024,
       sum(riders) FILTER (year = 2024 AND month = 10) AS m_10_2024,
       sum(riders) FILTER (year = 2024 AND month = 11) AS m_11_2024,
       sum(riders) FILTER (year = 2024 AND month = 12) AS m_12_2024,
       sum(riders) FILTER (year = 2025 AND month = 1) AS m_1_2025,
       sum(riders) FILTER (year = 2025 AND month = 2) AS m_2_2025,
       sum(riders) FILTER (year = 2025 AND month = 3) AS m_3_2025,
       sum(riders) FILTER (year = 2025 AND month = 4) AS m_4_2025,
       sum(riders) FILTER (year = 2025 AND month = 5) AS m_5_2025,
       sum(riders) FILTER (year = 2025 AND month = 6) AS m_6_2025,
       sum(riders) AS total_riders
FROM ${current_records}
WHERE ntd_id IS NOT NULL AND report_date IS NOT NULL
GROUP BY ALL
