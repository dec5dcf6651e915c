-- The rows and control total of each export and day, once all run days are processed. Dimensions have no day.
-- uses: nav_cents, holding_cents, sized_breaks, run_days, dq_results, business_calendar
WITH amounts AS (
    SELECT 'fact_nav' AS export_name, nav_date AS export_day, nav::DECIMAL(30,0) * 0.0100 AS amount FROM nav_cents
    UNION ALL SELECT 'fact_client_holding', holding_date, cents::DECIMAL(30,0) * 0.01 FROM holding_cents
    UNION ALL SELECT 'recon_exception', run_date, impact_cents::DECIMAL(30,0) * 0.01
              FROM sized_breaks SEMI JOIN run_days USING (run_date)
    UNION ALL SELECT 'dq_result', run_date, records_failed::BIGINT FROM dq_results
    UNION ALL SELECT 'fact_trade', feed_date, quantity FROM trades
    UNION ALL SELECT 'dim_pool', NULL, length(pool_name) FROM pools
    UNION ALL SELECT 'dim_client', NULL, length(client_name) FROM client_master
    UNION ALL SELECT 'dim_security', NULL, length(name) FROM securities_master
    UNION ALL SELECT 'dim_date', NULL, is_business_day FROM business_calendar
)
SELECT export_name, export_day, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM amounts GROUP BY ALL
