-- uses: run_status
SELECT count(*) AS run_days, coalesce(sum(breaks), 0)::BIGINT AS run_breaks,
       (sum(dq_score) * 10)::BIGINT / (count(*) * 10) AS run_avg_dq
FROM run_status
