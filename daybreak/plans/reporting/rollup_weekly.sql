-- uses: run_status
SELECT run_date + (5 - isodow(run_date))::INT AS week_end, run_date, dq_score, total_nav AS total_nav_cad,
       breaks AS breaks_total, breaks_high, (count(*) OVER week)::INT AS days_in_period,
       (((sum(dq_score) OVER week * 20)::BIGINT + days_in_period) // (2 * days_in_period) * 0.1)::DECIMAL(4,1)
           AS avg_dq_score
FROM run_status WHERE isodow(run_date) <= 5
WINDOW week AS (PARTITION BY date_trunc('week', run_date))
