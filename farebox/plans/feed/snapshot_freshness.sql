-- The snapshots of every feed on 1 September 2025.
SELECT feed_id, count(file_id) AS snapshots, count(*) FILTER (fresh) AS fresh_snapshots,
       max(modified_at) AS newest_at,
       last(file_id ORDER BY modified_at, file_id) FILTER (fresh) AS chosen_file_id,
       fresh_snapshots = 0 AS needs_download
FROM (SELECT feed_id FROM snapshot_files UNION SELECT feed_id FROM feed_pages)
LEFT JOIN (SELECT *, modified_at >= TIMESTAMP '2025-07-03' AS fresh FROM snapshot_files WHERE file_name LIKE '%.csv')
    USING (feed_id)
GROUP BY feed_id
