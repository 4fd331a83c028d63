-- The cells that change meaning when they are converted.
SELECT ntd_id, column_name, raw_value, parsed,
       CASE WHEN contains(raw_value, '(') THEN 'parentheses'
            WHEN regexp_matches(raw_value, '[0-9][eE][0-9]') THEN 'exponent'
            WHEN kind != 'amount' AND regexp_matches(raw_value, '\.[0-9]') THEN 'dot_dropped' END AS reason
FROM ${number_cells}
WHERE parsed IS NOT NULL AND reason IS NOT NULL
