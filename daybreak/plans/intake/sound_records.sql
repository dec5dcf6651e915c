-- The data lines of the deliveries without a faulty line, each as a map from column name to text.
-- uses: split_lines, faulty_lines, delivered_values
SELECT line_id, feed_date, delivery, table_name, known_names, map_from_entries(list((name, value))) AS record
FROM split_lines ANTI JOIN faulty_lines USING (folder, delivery) JOIN delivered_values USING (line_id)
GROUP BY ALL
