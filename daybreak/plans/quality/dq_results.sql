-- Leaves out the wording in detail.
-- uses: run_days, dq_schema_validation, dq_price_completeness, dq_price_staleness, dq_price_outlier
-- uses: dq_price_duplicate, dq_referential_integrity, dq_fx_completeness
WITH counted AS (
    SELECT 'schema_validation' AS check_name, * FROM dq_schema_validation
    UNION ALL BY NAME SELECT 'price_completeness' AS check_name, * FROM dq_price_completeness
    UNION ALL BY NAME SELECT 'price_staleness' AS check_name, * FROM dq_price_staleness
    UNION ALL BY NAME SELECT 'price_outlier' AS check_name, * FROM dq_price_outlier
    UNION ALL BY NAME SELECT 'price_duplicate' AS check_name, * FROM dq_price_duplicate
    UNION ALL BY NAME SELECT 'referential_integrity' AS check_name, * FROM dq_referential_integrity
    UNION ALL BY NAME SELECT 'fx_completeness' AS check_name, * FROM dq_fx_completeness
), due AS (
    SELECT run_date,
           unnest(['schema_validation', 'price_completeness', 'price_staleness', 'price_outlier',
                   'price_duplicate', 'referential_integrity', 'fx_completeness']) AS check_name,
           unnest(['HIGH', 'HIGH', 'MEDIUM', 'HIGH', 'MEDIUM', 'HIGH', 'MEDIUM']) AS severity
    FROM run_days
), totals AS (
    SELECT run_date, check_name, severity,
           coalesce(sum(records_checked), 0)::BIGINT AS checked, coalesce(sum(records_failed), 0)::BIGINT AS failed
    FROM due LEFT JOIN counted USING (run_date, check_name) GROUP BY ALL
)
SELECT run_date, check_name, severity, checked AS records_checked, failed AS records_failed,
       (CASE WHEN checked = 0 THEN 10000 ELSE (20000 * (checked - failed) + checked) // (2 * checked) END
           * 0.0001)::DECIMAL(5,4) AS pass_rate
FROM totals
