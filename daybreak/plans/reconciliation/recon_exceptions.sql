-- uses: recon_positions
SELECT printf('BRK%s%04d', strftime(run_date, '%Y%m%d'), row_number() OVER (
           PARTITION BY run_date
           ORDER BY pool_id NULLS LAST, security_id NULLS LAST, break_type, internal_qty, custodian_qty
       )) AS break_id, *, 'OPEN' AS status
FROM recon_positions
