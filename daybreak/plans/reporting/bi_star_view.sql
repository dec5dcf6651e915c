-- uses: run_days, nav_cents, holding_cents, sized_breaks
WITH members AS (
    SELECT 'pool_class' AS dimension, pool_id AS id, coalesce(asset_class, '(blank)') AS member FROM pools
    UNION ALL SELECT 'client_type', client_id, coalesce(client_type, '(blank)') FROM client_master
    UNION ALL SELECT 'security_class', security_id, coalesce(asset_class, '(blank)') FROM securities_master
), facts AS (
    SELECT nav_date AS run_date, pool_id, nav FROM nav_cents
    UNION ALL BY NAME SELECT holding_date AS run_date, pool_id, client_id, cents FROM holding_cents
    UNION ALL BY NAME SELECT run_date, pool_id, security_id, impact_cents FROM sized_breaks
    UNION ALL BY NAME SELECT feed_date AS run_date, pool_id, security_id, status FROM trades WHERE status = 'PENDING'
), keyed AS (
    SELECT *, unnest(['pool_class', 'client_type', 'security_class']) AS dimension,
           unnest([pool_id, client_id, security_id]) AS id
    FROM facts
), cells AS (
    SELECT *, unnest((SELECT list(run_date) FROM run_days)) AS run_date FROM members
)
SELECT run_date, dimension, member,
       CASE WHEN dimension = 'pool_class' THEN coalesce(sum(nav), 0) / 100 END AS total_nav_cad,
       CASE WHEN dimension <> 'security_class' THEN coalesce(sum(cents), 0) / 100 END AS holdings_cad,
       CASE WHEN dimension <> 'client_type' THEN count(impact_cents) END AS open_breaks,
       CASE WHEN dimension <> 'client_type' THEN coalesce(sum(impact_cents), 0) / 100 END AS mv_impact_cad,
       CASE WHEN dimension <> 'client_type' THEN count(status) END AS pending_trades
FROM cells LEFT JOIN keyed USING (run_date, dimension, id)
GROUP BY run_date, dimension, member
