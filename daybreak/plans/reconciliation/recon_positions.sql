-- uses: sized_breaks
SELECT * EXCLUDE (impact_cents, severity), impact_cents / 100 AS mv_impact_cad, severity FROM sized_breaks
