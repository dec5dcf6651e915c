-- uses: landed_masters, sound_records
FROM client_master WHERE NOT EXISTS (FROM landed_masters)
UNION ALL
SELECT record['client_id'], record['client_name'], record['client_type']
FROM sound_records SEMI JOIN landed_masters USING (delivery) WHERE table_name = 'client_master'
