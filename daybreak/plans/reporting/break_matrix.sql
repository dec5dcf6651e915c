-- uses: sized_breaks
SELECT shown AS break_type,
       count(*) FILTER (severity = 'HIGH') AS high, count(*) FILTER (severity = 'MEDIUM') AS medium,
       count(*) FILTER (severity = 'LOW') AS low, count(severity) AS total
FROM (SELECT unnest(['QUANTITY_MISMATCH', 'MISSING_IN_CUSTODIAN', 'MISSING_IN_INTERNAL', 'TOTAL']) AS shown)
LEFT JOIN (SELECT unnest([break_type, 'TOTAL']) AS shown, severity FROM sized_breaks) USING (shown)
GROUP BY shown
