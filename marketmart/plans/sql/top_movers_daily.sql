-- Each day's five largest 24-hour percent changes.
WITH s AS (
    SELECT DISTINCT id, symbol, priceChangePercent, "timestamp" FROM ticker_price_change
    WHERE symbol IS NOT NULL AND priceChangePercent IS NOT NULL
), d AS (
    SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS date, priceChangePercent,
           row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', "timestamp") AS DATE) ORDER BY "timestamp" DESC, priceChangePercent DESC) AS rn
    FROM s
), r AS (
    SELECT date, symbol, priceChangePercent,
           row_number() OVER (PARTITION BY date ORDER BY priceChangePercent DESC, symbol) AS rank
    FROM d WHERE rn = 1
)
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, priceChangePercent AS price_change_percent FROM r WHERE rank <= 5
