-- uses: run_days
WITH needed AS (
    SELECT DISTINCT i.feed_date AS run_date, m.currency,
           NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.feed_date = i.feed_date AND f.from_ccy = m.currency) AS unquoted
    FROM internal_positions i JOIN securities_master m USING (security_id)
    WHERE m.currency <> 'CAD'
)
SELECT run_date, count(currency) AS records_checked, count(*) FILTER (unquoted) AS records_failed,
       coalesce(string_agg(currency, ', ' ORDER BY currency) FILTER (unquoted), '') AS missing_currencies
FROM run_days LEFT JOIN needed USING (run_date) GROUP BY run_date
