-- uses: recon_exceptions, break_evidence
WITH judged AS (
    SELECT e.*, CASE WHEN break_type = 'MISSING_IN_INTERNAL' THEN ['DATA_ENTRY_ERROR', 'Data Management']
                     WHEN has_pending_trade THEN ['UNSETTLED_TRADE', 'Trade Settlement']
                     WHEN fx_missing THEN ['FX_MISMATCH', 'Pricing']
                     WHEN price_missing OR price_bad THEN ['PRICING_ERROR', 'Pricing']
                     WHEN break_type = 'MISSING_IN_CUSTODIAN' THEN ['TIMING_DIFFERENCE', 'Custody']
                     ELSE ['TIMING_DIFFERENCE', 'Fund Accounting'] END AS ruling
    FROM recon_exceptions e JOIN break_evidence USING (break_id)
)
SELECT * EXCLUDE (ruling), ruling[1] AS root_cause, ruling[2] AS owner_team,
       CASE severity WHEN 'HIGH' THEN 'P1' WHEN 'MEDIUM' THEN 'P2' ELSE 'P3' END AS priority
FROM judged
