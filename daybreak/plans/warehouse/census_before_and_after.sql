-- Each named table and date before and after a full run. Results and calendar start without rows.
-- uses: table_census, table_census_on_loaded_tables
WITH given AS (
    FROM table_census
    WHERE table_name NOT IN ('fact_nav', 'fact_client_holding', 'recon_exception', 'dq_result', 'dim_date')
), both_times AS (
    SELECT table_name, row_date, row_count AS rows_before FROM given
    UNION ALL BY NAME
    FROM table_census_on_loaded_tables
)
SELECT table_name, row_date, coalesce(max(rows_before), 0) AS rows_before, coalesce(max(row_count), 0) AS rows_after,
       coalesce(max(control_total), 0) AS control_total
FROM both_times GROUP BY ALL
