-- uses: landed_masters, sound_records
FROM securities_master WHERE NOT EXISTS (FROM landed_masters)
UNION ALL
SELECT record['security_id'], record['isin'], record['ticker'], record['name'], record['asset_class'],
       record['pool_id'], record['currency'], record['country']
FROM sound_records SEMI JOIN landed_masters USING (delivery) WHERE table_name = 'securities_master'
