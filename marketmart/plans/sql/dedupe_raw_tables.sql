-- Row count and distinct-id count of each raw table.
SELECT 'ticker_prices' AS table_name, count(*) AS rows_before, count(DISTINCT id) AS rows_after FROM ticker_prices
UNION ALL
SELECT 'ticker_price_change', count(*), count(DISTINCT id) FROM ticker_price_change
UNION ALL
SELECT 'account_snapshot', count(*), count(DISTINCT id) FROM account_snapshot
