-- uses: position_row_faults
SELECT feed_date AS run_date, count(*) AS records_checked,
       count(*) FILTER (bad_security OR bad_pool) AS records_failed,
       count(*) FILTER (bad_security) AS unknown_security, count(*) FILTER (bad_pool) AS unknown_pool
FROM position_row_faults GROUP BY ALL
