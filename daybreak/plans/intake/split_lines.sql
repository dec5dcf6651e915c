-- The non-empty lines of the known files, with their fields and their header's; null where the quoting is broken.
-- uses: dated_lines, delivered_files
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
                  IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
              ] END AS fields
    FROM dated_lines JOIN delivered_files ON file_name = table_name || '.csv'
    WHERE line_text <> '' AND IF(dated, feed_date IS NOT NULL, folder = 'reference')
)
SELECT *, line_id = first_value(line_id) OVER its_piece AS is_header, first_value(fields) OVER its_piece AS header
FROM split
WINDOW its_piece AS (PARTITION BY folder, delivery, file_name, piece ORDER BY line_id)
