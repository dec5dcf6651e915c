-- The lines that cannot be loaded, judged value by value.
-- uses: split_lines, delivered_values
WITH digits AS (
    SELECT unnest(string_split(listed, ',')) AS name, whole_digits, places
    FROM (VALUES ('quantity,units_held', 15, 4), ('price,cost_basis_local', 6, 4), ('rate', 1, 6),
                 ('opening_cash,subscriptions,redemptions,trade_settlement,fees,closing_cash', 16, 2),
                 ('mgmt_fee_bps', 10, 0)) numbers(listed, whole_digits, places)
), unreadable AS (
    SELECT line_id
    FROM delivered_values LEFT JOIN digits USING (name)
    WHERE value IS NOT NULL AND CASE
        WHEN places IS NOT NULL THEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            AND length(ltrim(split_part(value, '.', 1), '+-0')) <= whole_digits
            AND length(rtrim(split_part(value, '.', 2), '0')) <= places
            AND (places > 0 OR try_cast(value AS INT) IS NOT NULL)
        WHEN name LIKE '%_date' THEN length(value) = 10 AND value >= '0001'
            AND strftime(try_cast(value AS DATE), '%Y-%m-%d') = value
        WHEN name = 'price_timestamp' THEN length(value) = 19 AND value >= '0001'
            AND strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = value
        ELSE true END IS NOT TRUE
), judged AS (
    SELECT line_id, folder, delivery, file_name, piece, line_text,
           CASE WHEN (len(list_intersect(header, known_names)) = len(header)) IS NOT TRUE
                THEN IF(is_header, 'BAD_HEADER', NULL)
                WHEN (len(fields) <= len(header)) IS NOT TRUE THEN 'BAD_FIELDS'
                WHEN line_id IN (FROM unreadable) THEN 'BAD_VALUE' END AS fault
    FROM split_lines
)
FROM judged WHERE fault IS NOT NULL
