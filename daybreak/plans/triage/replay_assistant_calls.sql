-- uses: triaged_exceptions
WITH recordings AS (
    SELECT *, regexp_replace(response, '(?s)^```[^\n]*\n(.*\n)```(\r?\n)?$', '\1') AS reply,
           CASE WHEN json_valid(reply) THEN reply ELSE 'null' END::JSON AS body,
           row_number() OVER (PARTITION BY run_date, pool_id, security_id ORDER BY received_at, analysis_id) AS attempt
    FROM break_analyses
), judged AS (
    SELECT *, (body ->> 'root_cause') IN ('UNSETTLED_TRADE', 'CORPORATE_ACTION', 'PRICING_ERROR', 'TIMING_DIFFERENCE',
                                          'DATA_ENTRY_ERROR', 'FX_MISMATCH', 'UNKNOWN')
        AND (body ->> 'owner_team') IN ('Trade Settlement', 'Pricing', 'Fund Accounting', 'Custody', 'Data Management')
        AND (body ->> 'priority') IN ('P1', 'P2', 'P3') AND json_type(body, 'resolution_note') = 'VARCHAR' AS fits
    FROM recordings
), played AS (
    SELECT run_date, pool_id, security_id, coalesce(min(attempt) FILTER (fits), count(*)) AS tries,
           arg_min(body ->> 'root_cause', attempt) FILTER (fits) AS answer
    FROM judged GROUP BY ALL
)
SELECT run_date,
       CASE WHEN tries IS NULL THEN 'SKIPPED' WHEN answer IS NULL THEN 'FAILED' WHEN tries = 1 THEN 'ANSWERED'
            ELSE 'RETRIED' END AS outcome,
       coalesce(answer, root_cause) AS root_cause, count(*) AS breaks, coalesce(sum(tries), 0)::BIGINT AS attempts,
       attempts - count(answer) AS failed_attempts
FROM triaged_exceptions LEFT JOIN played USING (run_date, pool_id, security_id)
GROUP BY 1, 2, 3
