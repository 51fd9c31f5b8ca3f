-- Gaps of more than 24 hours between consecutive distinct sightings of a symbol.
WITH t AS (
    SELECT DISTINCT symbol, "timestamp" FROM ticker_prices
    WHERE symbol IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2014-01-01 00:00:00+00'
), g AS (
    SELECT symbol, lag("timestamp") OVER (PARTITION BY symbol ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end
    FROM t
)
SELECT symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
