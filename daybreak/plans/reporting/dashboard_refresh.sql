-- The headline cards, without the wording in narrative.
-- uses: run_status
SELECT run_date AS as_of, dq_score, total_nav AS total_nav_cad, (SELECT count(*) FROM pools) AS pool_count,
       breaks AS open_breaks, breaks_high AS high_breaks,
       CASE WHEN dq_score >= 95 THEN 'Healthy' WHEN dq_score >= 90 THEN 'Watch' ELSE 'Poor' END AS dq_status,
       CASE WHEN breaks = 0 THEN 'Clear' ELSE 'Review' END AS open_status,
       CASE WHEN breaks_high = 0 THEN 'None' ELSE 'Act today' END AS high_status
FROM run_status WHERE run_date = (SELECT max(feed_date) FROM internal_positions)
