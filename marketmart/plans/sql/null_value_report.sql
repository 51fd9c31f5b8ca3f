-- Row count and NULL count of every column of the five input tables.
SELECT 'ticker_prices' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS null_rows FROM ticker_prices
UNION ALL
SELECT 'ticker_prices' AS table_name, 'symbol' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "symbol" IS NULL) AS null_rows FROM ticker_prices
UNION ALL
SELECT 'ticker_prices' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "price" IS NULL) AS null_rows FROM ticker_prices
UNION ALL
SELECT 'ticker_prices' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_rows FROM ticker_prices
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'symbol' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "symbol" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'priceChange' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "priceChange" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'priceChangePercent' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "priceChangePercent" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'weightedAvgPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "weightedAvgPrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'prevClosePrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "prevClosePrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'lastPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lastPrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'lastQty' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lastQty" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'bidPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "bidPrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'bidQty' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "bidQty" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'askPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "askPrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'askQty' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "askQty" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'openPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "openPrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'highPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "highPrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'lowPrice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lowPrice" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'volume' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "volume" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'quoteVolume' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "quoteVolume" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'openTime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "openTime" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'closeTime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "closeTime" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'firstId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "firstId" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'lastId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "lastId" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "count" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'ticker_price_change' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_rows FROM ticker_price_change
UNION ALL
SELECT 'account_snapshot' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS null_rows FROM account_snapshot
UNION ALL
SELECT 'account_snapshot' AS table_name, 'asset' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "asset" IS NULL) AS null_rows FROM account_snapshot
UNION ALL
SELECT 'account_snapshot' AS table_name, 'free' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "free" IS NULL) AS null_rows FROM account_snapshot
UNION ALL
SELECT 'account_snapshot' AS table_name, 'locked' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "locked" IS NULL) AS null_rows FROM account_snapshot
UNION ALL
SELECT 'account_snapshot' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_rows FROM account_snapshot
UNION ALL
SELECT 'landed_responses' AS table_name, 'response_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "response_id" IS NULL) AS null_rows FROM landed_responses
UNION ALL
SELECT 'landed_responses' AS table_name, 'schedule' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "schedule" IS NULL) AS null_rows FROM landed_responses
UNION ALL
SELECT 'landed_responses' AS table_name, 'endpoint' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "endpoint" IS NULL) AS null_rows FROM landed_responses
UNION ALL
SELECT 'landed_responses' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "status" IS NULL) AS null_rows FROM landed_responses
UNION ALL
SELECT 'landed_responses' AS table_name, 'fetched_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_rows FROM landed_responses
UNION ALL
SELECT 'landed_responses' AS table_name, 'body' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "body" IS NULL) AS null_rows FROM landed_responses
UNION ALL
SELECT 'name_mapping' AS table_name, 'full_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "full_name" IS NULL) AS null_rows FROM name_mapping
UNION ALL
SELECT 'name_mapping' AS table_name, 'abbreviation' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "abbreviation" IS NULL) AS null_rows FROM name_mapping
