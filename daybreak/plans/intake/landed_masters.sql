-- The highest delivery of the masters with four readable files and sound keys; no row if there is none.
-- uses: split_lines, faulty_lines, sound_records
WITH keyed AS (
    SELECT delivery, table_name,
           [record[name] FOR name IN known_names[1:IF(table_name = 'client_allocations', 2, 1)]] AS key
    FROM sound_records WHERE feed_date IS NULL
), badly_keyed AS (
    SELECT delivery FROM keyed GROUP BY delivery, table_name, key HAVING count(*) > 1 OR list_count(key) < len(key)
)
SELECT delivery
FROM split_lines ANTI JOIN faulty_lines USING (folder, delivery) ANTI JOIN badly_keyed USING (delivery)
WHERE NOT dated
GROUP BY delivery HAVING count(DISTINCT table_name) = 4
ORDER BY delivery DESC LIMIT 1
