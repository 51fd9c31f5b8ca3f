-- Each day's ten largest quote volumes with their share of the day.
WITH s AS (
    SELECT DISTINCT id, symbol, quoteVolume, "timestamp" FROM ticker_price_change
    WHERE symbol IS NOT NULL AND quoteVolume IS NOT NULL
), d AS (
    SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS date, quoteVolume,
           row_number() OVER (PARTITION BY symbol, CAST(timezone('UTC', "timestamp") AS DATE) ORDER BY "timestamp" DESC, quoteVolume DESC) AS rn
    FROM s
), r AS (
    SELECT date, symbol, quoteVolume, quoteVolume / nullif(sum(quoteVolume) OVER (PARTITION BY date), 0) AS share,
           row_number() OVER (PARTITION BY date ORDER BY quoteVolume DESC, symbol) AS rank
    FROM d WHERE rn = 1
)
SELECT date, CAST(rank AS INTEGER) AS rank, symbol, quoteVolume AS quote_volume, share FROM r WHERE rank <= 10
