-- uses: run_days
WITH opening AS (
    SELECT pool_id, security_id, feed_date, feed_seq, 'OPENING' AS kind,
           coalesce(quantity, 0) AS quantity, coalesce(cost_basis_local, 0) AS price
    FROM internal_positions WHERE feed_date = (SELECT min(run_date) FROM run_days)
    QUALIFY row_number() OVER (PARTITION BY pool_id, security_id ORDER BY feed_seq DESC) = 1
), settled AS (
    SELECT pool_id, security_id, feed_date, feed_seq, CASE WHEN side = 'BUY' THEN 'BUY' ELSE 'SELL' END, quantity, price
    FROM trades
    WHERE feed_date > (SELECT min(run_date) FROM run_days)
      AND status = 'SETTLED' AND quantity IS NOT NULL AND price IS NOT NULL
), histories AS (
    SELECT pool_id, security_id,
           list({'day': feed_date, 'kind': kind, 'q': (quantity * 10000)::HUGEINT, 'c': (price * 10000)::HUGEINT}
                ORDER BY feed_date, feed_seq) AS moves
    FROM (FROM opening UNION ALL FROM settled)
    WHERE pool_id IS NOT NULL AND security_id IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT *, unnest((SELECT list(run_date) FROM run_days)) AS position_date FROM histories
), rolled AS (
    SELECT *, list_reduce(
        list_prepend({'day': position_date, 'kind': '', 'q': 0::HUGEINT, 'c': 0::HUGEINT},
                     list_filter(moves, lambda m: m.day <= position_date)),
        lambda s, m: {
            'day': m.day, 'kind': m.kind,
            'q': CASE WHEN m.kind = 'SELL' THEN greatest(0, s.q - m.q) ELSE s.q + m.q END,
            'c': CASE WHEN m.kind = 'OPENING' THEN m.c WHEN m.kind = 'SELL' THEN s.c WHEN s.q + m.q = 0 THEN 0
                      ELSE sign(s.q * s.c + m.q * m.c) * sign(s.q + m.q)
                           * ((2 * abs(s.q * s.c + m.q * m.c) + abs(s.q + m.q)) // (2 * abs(s.q + m.q))) END
        }) AS state
    FROM daily
)
SELECT position_date, pool_id, security_id, (state.q::DECIMAL(24,0) * 0.0001)::DECIMAL(24,4) AS quantity,
       (state.c::DECIMAL(24,0) * 0.0001)::DECIMAL(24,4) AS cost_basis_local
FROM rolled WHERE state.q > 0
