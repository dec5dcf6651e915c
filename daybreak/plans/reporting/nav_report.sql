-- uses: nav_by_pool, daily_pnl
SELECT nav_date, pool_id, pool_name, n.* EXCLUDE (nav_date, pool_id), daily_pnl_cad,
       row_number() OVER (PARTITION BY nav_date ORDER BY n.nav_cad DESC, pool_id)::INT AS size_rank
FROM nav_by_pool n JOIN daily_pnl USING (nav_date, pool_id) JOIN pools USING (pool_id)
