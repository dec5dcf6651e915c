-- The rows and control total of each named table and date, once all days of the tables have been run.
-- Only by way of text does a wide decimal become the very nearest double.
-- uses: nav_by_pool, client_holdings, recon_exceptions, dq_results, business_calendar, run_days
WITH amounts AS (
    SELECT 'fact_nav' AS table_name, nav_date AS row_date, nav_cad::DECIMAL(30,2)::DECIMAL(38,6) AS amount
    FROM nav_by_pool
    UNION ALL SELECT 'fact_client_holding', holding_date, holding_value_cad::DECIMAL(30,2) FROM client_holdings
    UNION ALL SELECT 'recon_exception', run_date, mv_impact_cad::DECIMAL(30,2)
              FROM recon_exceptions SEMI JOIN run_days USING (run_date)
    UNION ALL SELECT 'dq_result', run_date, records_failed FROM dq_results
    UNION ALL SELECT 'dim_date', calendar_date, is_business_day FROM business_calendar
    UNION ALL SELECT 'dim_pool', NULL, length(pool_name) FROM pools
    UNION ALL SELECT 'dim_client', NULL, length(client_name) FROM client_master
    UNION ALL SELECT 'dim_security', NULL, length(name) FROM securities_master
    UNION ALL SELECT 'client_allocation', NULL, units_held FROM client_allocations
    UNION ALL SELECT 'fact_trade', feed_date, quantity FROM trades
    UNION ALL SELECT 'fact_price', feed_date, price FROM market_prices
    UNION ALL SELECT 'fact_fx', feed_date, rate FROM fx_rates
    UNION ALL SELECT 'fact_position_internal', feed_date, quantity FROM internal_positions
    UNION ALL SELECT 'fact_position_custodian', feed_date, quantity FROM custodian_positions
    UNION ALL SELECT 'fact_cash', feed_date, closing_cash FROM cash_ledger
)
SELECT table_name, row_date, count(*) AS row_count, coalesce(sum(amount), 0)::VARCHAR::DOUBLE AS control_total
FROM amounts GROUP BY ALL
