-- uses: row_completeness
SELECT feed_date AS run_date, feed, count(*) AS records_checked, count(*) FILTER (incomplete) AS records_failed
FROM row_completeness GROUP BY ALL
