-- uses: landed_masters, sound_records
FROM pools WHERE NOT EXISTS (FROM landed_masters)
UNION ALL
SELECT record['pool_id'], record['pool_name'], record['asset_class'], record['base_currency'],
       record['mgmt_fee_bps']::INT, record['inception_date']::DATE
FROM sound_records SEMI JOIN landed_masters USING (delivery) WHERE table_name = 'pools'
