-- One row per data line and column.
-- uses: split_lines
SELECT line_id, name, nullif(nullif(field, ''), 'NaN') AS value
FROM (SELECT line_id, unnest(header) AS name, unnest(fields) AS field FROM split_lines WHERE NOT is_header)
