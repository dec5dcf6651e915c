-- uses: dq_schema_validation
SELECT feed, run_date AS feed_date, records_checked AS row_count FROM dq_schema_validation
