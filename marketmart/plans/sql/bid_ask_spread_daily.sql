-- Mean and largest relative bid-ask spread per symbol and day.
WITH s AS (
    SELECT DISTINCT id, symbol, bidPrice, askPrice, "timestamp" FROM ticker_price_change
    WHERE symbol IS NOT NULL AND bidPrice > 0 AND askPrice > 0
)
SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       avg((askPrice - bidPrice) / ((askPrice + bidPrice) / 2)) AS mean_spread,
       max((askPrice - bidPrice) / ((askPrice + bidPrice) / 2)) AS max_spread,
       count(*) AS samples
FROM s GROUP BY 1, 2
