-- One row per distinct price row (copies of a retried insert counted once).
SELECT DISTINCT id, symbol, price, "timestamp" FROM ticker_prices
