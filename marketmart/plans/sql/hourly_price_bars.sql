-- Hourly open-high-low-close bars per symbol over distinct price rows.
WITH p AS (
    SELECT DISTINCT id, symbol, price, "timestamp" FROM ticker_prices WHERE symbol IS NOT NULL AND price IS NOT NULL
)
SELECT symbol, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour_start,
       (array_agg(price ORDER BY "timestamp", price))[1] AS open,
       max(price) AS high, min(price) AS low,
       (array_agg(price ORDER BY "timestamp" DESC, price DESC))[1] AS close,
       count(*) AS ticks
FROM p GROUP BY 1, 2
