-- Latest known price of every symbol: its row with the greatest timestamp, then the greatest price.
SELECT symbol, price, "timestamp" FROM (
    SELECT symbol, price, "timestamp",
           row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, price DESC) AS rn
    FROM ticker_prices WHERE symbol IS NOT NULL AND price IS NOT NULL
) WHERE rn = 1
