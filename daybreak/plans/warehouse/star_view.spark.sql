-- The BI measures per run day, dimension and member. A null first or last day leaves that end open.
-- Each fact is added up by member straight after its join, so only those few totals are shuffled.
-- Take the hints off a dimension that is too large to broadcast; Spark then splits the ids that are hot in its joins.
WITH pools AS (
    SELECT pool_id, coalesce(asset_class, :blank) AS member FROM dim_pool
), clients AS (
    SELECT client_id, coalesce(client_type, :blank) AS member FROM dim_client
), securities AS (
    SELECT security_id, coalesce(asset_class, :blank) AS member FROM dim_security
), totals (run_date, dimension, member, nav, holdings, open_breaks, impact, pending_trades) AS (
    SELECT /*+ BROADCAST(pools) */ nav_date, 'pool_class', member, sum(nav_cad), 0, 0, 0, 0
    FROM fact_nav JOIN pools USING (pool_id) GROUP BY nav_date, member
    UNION ALL
    SELECT /*+ BROADCAST(pools) */ holding_date, 'pool_class', member, 0, sum(holding_value_cad), 0, 0, 0
    FROM fact_client_holding JOIN pools USING (pool_id) GROUP BY holding_date, member
    UNION ALL
    SELECT /*+ BROADCAST(clients) */ holding_date, 'client_type', member, 0, sum(holding_value_cad), 0, 0, 0
    FROM fact_client_holding JOIN clients USING (client_id) GROUP BY holding_date, member
    UNION ALL
    SELECT /*+ BROADCAST(pools) */ run_date, 'pool_class', member,
           0, 0, count_if(status = 'OPEN'), sum(mv_impact_cad), 0
    FROM recon_exception JOIN pools USING (pool_id) GROUP BY run_date, member
    UNION ALL
    SELECT /*+ BROADCAST(securities) */ run_date, 'security_class', member,
           0, 0, count_if(status = 'OPEN'), sum(mv_impact_cad), 0
    FROM recon_exception JOIN securities USING (security_id) GROUP BY run_date, member
    UNION ALL
    SELECT /*+ BROADCAST(pools) */ feed_date, 'pool_class', member, 0, 0, 0, 0, count(*)
    FROM fact_trade JOIN pools USING (pool_id) WHERE status = 'PENDING' GROUP BY feed_date, member
    UNION ALL
    SELECT /*+ BROADCAST(securities) */ feed_date, 'security_class', member, 0, 0, 0, 0, count(*)
    FROM fact_trade JOIN securities USING (security_id) WHERE status = 'PENDING' GROUP BY feed_date, member
), members AS (
    SELECT 'pool_class' AS dimension, coalesce(asset_class, :blank) AS member FROM dim_pool
    UNION SELECT 'client_type', coalesce(client_type, :blank) FROM dim_client
    UNION SELECT 'security_class', coalesce(asset_class, :blank) FROM dim_security
), run_days AS (
    SELECT collect_set(run_date) AS days FROM dq_result
    WHERE run_date >= coalesce(:first_day, run_date) AND run_date <= coalesce(:last_day, run_date)
), cells AS (
    SELECT run_date, dimension, member, false AS was_run, nav, holdings, open_breaks, impact, pending_trades
    FROM totals
    WHERE run_date >= coalesce(:first_day, run_date) AND run_date <= coalesce(:last_day, run_date)
    UNION ALL
    SELECT explode(days), dimension, member, true, 0, 0, 0, 0, 0
    FROM (SELECT *, (SELECT days FROM run_days) AS days FROM members)
)
SELECT run_date, dimension, member,
       IF(dimension = 'pool_class', sum(nav), NULL) AS total_nav_cad,
       IF(dimension <> 'security_class', sum(holdings), NULL) AS holdings_cad,
       IF(dimension <> 'client_type', sum(open_breaks), NULL) AS open_breaks,
       IF(dimension <> 'client_type', sum(impact), NULL) AS mv_impact_cad,
       IF(dimension <> 'client_type', sum(pending_trades), NULL) AS pending_trades
FROM cells GROUP BY run_date, dimension, member HAVING any(was_run)
