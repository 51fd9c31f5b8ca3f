-- Distinct raw rows dated outside 2014-01-01..2050-01-01.
SELECT DISTINCT 'ticker_prices' AS table_name, id, "timestamp" FROM ticker_prices
WHERE CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2014-01-01' OR CAST(timezone('UTC', "timestamp") AS DATE) > DATE '2050-01-01'
UNION ALL
SELECT DISTINCT 'ticker_price_change' AS table_name, id, "timestamp" FROM ticker_price_change
WHERE CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2014-01-01' OR CAST(timezone('UTC', "timestamp") AS DATE) > DATE '2050-01-01'
UNION ALL
SELECT DISTINCT 'account_snapshot' AS table_name, id, "timestamp" FROM account_snapshot
WHERE CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2014-01-01' OR CAST(timezone('UTC', "timestamp") AS DATE) > DATE '2050-01-01'
