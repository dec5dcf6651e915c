-- uses: landed_masters, sound_records
FROM client_allocations WHERE NOT EXISTS (FROM landed_masters)
UNION ALL
SELECT record['client_id'], record['pool_id'], record['units_held']::DECIMAL(19,4), record['as_of_date']::DATE
FROM sound_records SEMI JOIN landed_masters USING (delivery) WHERE table_name = 'client_allocations'
