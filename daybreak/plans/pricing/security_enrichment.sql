SELECT s.security_id, s.ticker,
       CASE WHEN s.ticker LIKE '%.TO' THEN 'CAD' ELSE 'USD' END AS listing_currency,
       CASE WHEN s.ticker LIKE '%.TO' THEN 'CA' ELSE 'US' END AS listing_country,
       p.asset_class AS pool_asset_class,
       coalesce(s.currency = listing_currency, false) AS currency_agrees,
       coalesce(s.asset_class = p.asset_class, false) AS class_agrees
FROM securities_master s LEFT JOIN pools p USING (pool_id)
