WITH quotes AS (
    SELECT feed_date, from_ccy AS currency, arg_max(rate, feed_seq) AS rate
    FROM fx_rates WHERE to_ccy = 'CAD' AND rate IS NOT NULL GROUP BY ALL
), dates AS (
    SELECT feed_date FROM fx_rates UNION SELECT feed_date FROM internal_positions
    UNION SELECT feed_date FROM custodian_positions UNION SELECT feed_date FROM trades
), currencies AS (
    SELECT currency FROM securities_master WHERE currency IS NOT NULL UNION SELECT 'CAD' UNION SELECT 'USD'
), wanted AS (
    SELECT feed_date, unnest((SELECT list(currency) FROM currencies)) AS currency FROM dates
), found AS (
    SELECT w.*, q.rate AS same_day,
           (SELECT arg_max(e.rate, e.feed_date) FROM quotes e
            WHERE e.currency = 'USD' AND w.currency = 'USD' AND e.feed_date < w.feed_date) AS carried
    FROM wanted w LEFT JOIN quotes q USING (feed_date, currency)
)
SELECT feed_date, currency,
       coalesce(same_day, carried, CASE currency WHEN 'USD' THEN 1.35 ELSE 1 END)::DECIMAL(7,6) AS rate,
       CASE WHEN same_day IS NOT NULL THEN 'SAME_DAY' WHEN carried IS NOT NULL THEN 'CARRIED'
            ELSE 'DEFAULT' END AS basis
FROM found
