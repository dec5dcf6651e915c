-- The files of a dated delivery and of the masters, with the columns that each may have.
SELECT table_name, dated, string_split(header, ',') AS known_names
FROM (VALUES
    ('market_prices', true, 'security_id,price_date,price,currency,price_timestamp,source'),
    ('fx_rates', true, 'from_ccy,to_ccy,rate,rate_date'),
    ('internal_positions', true, 'pool_id,security_id,quantity,cost_basis_local,position_date'),
    ('custodian_positions', true, 'pool_id,security_id,quantity,position_date'),
    ('trades', true, 'trade_id,trade_date,pool_id,security_id,side,quantity,price,settlement_date,status'),
    ('cash_ledger', true,
     'pool_id,cash_date,opening_cash,subscriptions,redemptions,trade_settlement,fees,closing_cash'),
    ('securities_master', false, 'security_id,isin,ticker,name,asset_class,pool_id,currency,country'),
    ('pools', false, 'pool_id,pool_name,asset_class,base_currency,mgmt_fee_bps,inception_date'),
    ('client_master', false, 'client_id,client_name,client_type'),
    ('client_allocations', false, 'client_id,pool_id,units_held,as_of_date')
) files(table_name, dated, header)
