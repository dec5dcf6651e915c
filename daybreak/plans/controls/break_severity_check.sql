-- uses: recon_exceptions
SELECT break_id, pool_id, security_id, break_type, mv_impact_cad,
       CASE WHEN mv_impact_cad >= 1000000 THEN 'HIGH' WHEN mv_impact_cad >= 100000 THEN 'MEDIUM'
            ELSE 'LOW' END AS computed_severity,
       severity AS stored_severity, severity = computed_severity AS agrees
FROM recon_exceptions
