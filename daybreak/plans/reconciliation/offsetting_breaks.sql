-- uses: recon_exceptions
WITH nets AS (
    SELECT run_date, security_id, pool_id, sum(qty_diff) AS net, list(break_id) AS ids,
           sum(mv_impact_cad::DECIMAL(26,2)) AS impact
    FROM recon_exceptions WHERE pool_id IS NOT NULL AND security_id IS NOT NULL GROUP BY ALL
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, security_id, net ORDER BY pool_id) AS place FROM nets
)
SELECT run_date, security_id, short.pool_id AS book_pool_id, surplus.pool_id AS custodian_pool_id,
       short.net::DECIMAL(30,4) AS quantity, list_sort(short.ids || surplus.ids) AS break_ids,
       ((short.impact + surplus.impact) * 100)::HUGEINT / 100 AS mv_impact_cad
FROM queued short JOIN queued surplus USING (run_date, security_id, place)
WHERE short.net > 0 AND surplus.net = -short.net
