-- uses: dated_lines, delivered_files, split_lines, faulty_lines
WITH by_file AS (
    SELECT feed_date, delivery, table_name, count(line_id) AS lines, count(*) FILTER (NOT is_header) AS data,
           count(fault) AS faults
    FROM (SELECT DISTINCT feed_date, delivery FROM dated_lines WHERE feed_date IS NOT NULL)
    JOIN delivered_files ON dated
    LEFT JOIN (SELECT feed_date, delivery, table_name, line_id, is_header FROM split_lines)
        USING (feed_date, delivery, table_name)
    LEFT JOIN (SELECT line_id, fault FROM faulty_lines) USING (line_id)
    GROUP BY ALL
)
SELECT feed_date, delivery,
       coalesce(string_agg(table_name || '.csv', ', ' ORDER BY table_name) FILTER (lines = 0), '') AS missing_files,
       sum(data)::BIGINT AS data_lines, sum(faults)::BIGINT AS faulty_lines,
       CASE WHEN min(lines) = 0 THEN 'MISSING_FILE' WHEN sum(faults) > 0 THEN 'MALFORMED' ELSE 'ACCEPTED' END AS verdict
FROM by_file GROUP BY feed_date, delivery
