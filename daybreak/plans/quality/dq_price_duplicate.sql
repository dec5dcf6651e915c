-- uses: price_row_faults
SELECT feed_date AS run_date, count(*) AS records_checked, count(*) FILTER (surplus) AS records_failed
FROM price_row_faults GROUP BY ALL
