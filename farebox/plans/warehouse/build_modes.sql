-- One row per initial of the mode group.
SELECT mode_id, min(three_mode) AS mode_name,
       CASE mode_id
           WHEN 'B' THEN 'all surface transportation modes, including Demand Response mode'
           WHEN 'F' THEN ' includes only Ferryboat mode'
           WHEN 'R' THEN 'includes all modes that run along rails, as well as Aerial Tramway'
       END AS mode_desc
FROM ${master_rows}
WHERE three_mode != ''
GROUP BY mode_id
