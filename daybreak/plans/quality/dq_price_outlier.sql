-- uses: price_row_faults
SELECT feed_date AS run_date, count(*) AS records_checked,
       count(*) FILTER (non_positive OR moved) AS records_failed,
       count(*) FILTER (non_positive) AS non_positive, count(*) FILTER (moved) AS moved
FROM price_row_faults GROUP BY feed_date
