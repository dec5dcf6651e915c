-- What a full run returns, given the tables as they are after loading.
-- uses: run_status, run_totals, holding_cents, triaged_exceptions
SELECT *,
       (SELECT coalesce(sum(cents), 0) / 100 FROM holding_cents WHERE holding_date = s.run_date) AS holdings_value_cad,
       (SELECT count(*) FROM triaged_exceptions e WHERE e.run_date = s.run_date AND root_cause = 'UNSETTLED_TRADE')
           AS unsettled_breaks,
       (SELECT run_breaks FROM run_totals) AS run_breaks, (SELECT run_avg_dq FROM run_totals) AS run_avg_dq
FROM run_status s
