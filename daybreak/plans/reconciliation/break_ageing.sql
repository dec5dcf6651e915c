-- uses: run_days, recon_positions
WITH numbered AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS day_number FROM run_days
), marked AS (
    SELECT *,
           day_number - dense_rank() OVER (PARTITION BY pool_id, security_id, break_type ORDER BY run_date) AS episode
    FROM recon_positions JOIN numbered USING (run_date)
)
SELECT pool_id, security_id, break_type, min(run_date) AS first_date, max(run_date) AS last_date,
       count(DISTINCT run_date)::INT AS days_open, max(mv_impact_cad) AS peak_impact_cad,
       max(run_date) = (SELECT max(run_date) FROM run_days) AS still_open
FROM marked GROUP BY pool_id, security_id, break_type, episode
