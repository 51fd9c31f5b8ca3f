-- Symbols whose last poll is before 2024-03-24 00:00 UTC, with whole days to 2024-03-31.
WITH l AS (SELECT symbol, max("timestamp") AS last_seen FROM ticker_prices WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, last_seen, CAST(DATE '2024-03-31' - CAST(timezone('UTC', last_seen) AS DATE) AS INTEGER) AS days_silent
FROM l WHERE last_seen < TIMESTAMPTZ '2024-03-24 00:00:00+00'
