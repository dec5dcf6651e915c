-- uses: break_matrix
SELECT break_type, total AS breaks, high AS high_breaks, medium AS medium_breaks
FROM break_matrix WHERE total > 0 OR break_type = 'TOTAL'
