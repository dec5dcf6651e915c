-- uses: run_status
SELECT date_trunc('month', run_date)::DATE AS month_start, run_date, dq_score, total_nav AS total_nav_cad,
       breaks AS breaks_total, breaks_high, (count(*) OVER same_month)::INT AS days_in_period,
       (((sum(dq_score) OVER same_month * 20)::BIGINT + days_in_period) // (2 * days_in_period) * 0.1)::DECIMAL(4,1)
           AS avg_dq_score
FROM run_status WHERE isodow(run_date) <= 5
WINDOW same_month AS (PARTITION BY date_trunc('month', run_date))
