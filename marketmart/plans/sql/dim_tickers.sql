-- Ticker dimension: one row per (symbol, display name) with the symbol's first sighting.
WITH sym AS (
    SELECT symbol, min("timestamp") AS start_timestamp
    FROM ticker_prices WHERE symbol IS NOT NULL GROUP BY symbol
), short AS (
    SELECT *, CASE WHEN length(symbol) > 4 THEN left(symbol, length(symbol) - 4) ELSE '' END AS symbol_short FROM sym
), named AS (
    SELECT DISTINCT s.symbol, s.symbol_short, coalesce(n.full_name, 'N/A') AS full_name, s.start_timestamp
    FROM short s LEFT JOIN name_mapping n ON n.abbreviation = s.symbol_short
)
SELECT md5(concat_ws('-', symbol, full_name, CAST(epoch_us(start_timestamp) AS VARCHAR))) AS id,
       symbol, symbol_short, full_name, start_timestamp,
       TIMESTAMPTZ '2024-04-01 02:00:00+00' AS updated_timestamp
FROM named
