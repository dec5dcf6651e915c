-- uses: paired_breaks
SELECT * EXCLUDE (internal_qty, custodian_qty) FROM paired_breaks
