-- Each statistics row against the latest price poll of its symbol at most one hour before it.
WITH s AS (
    SELECT DISTINCT id, symbol, lastPrice, "timestamp" FROM ticker_price_change
    WHERE symbol IS NOT NULL AND lastPrice IS NOT NULL
), p AS (
    SELECT DISTINCT id, symbol, price, "timestamp" FROM ticker_prices WHERE symbol IS NOT NULL AND price IS NOT NULL
), m AS (
    SELECT s.id, p.price, p."timestamp" AS pts,
           row_number() OVER (PARTITION BY s.id ORDER BY p."timestamp" DESC, p.price DESC) AS rn
    FROM s JOIN p ON s.symbol = p.symbol AND p."timestamp" <= s."timestamp"
                 AND p."timestamp" >= s."timestamp" - INTERVAL 1 HOUR
)
SELECT s.id AS stats_id, s.symbol, s."timestamp", s.lastPrice AS last_price, m.price AS poll_price,
       m.pts AS poll_timestamp, CASE WHEN m.price <> 0 THEN (s.lastPrice - m.price) / m.price END AS rel_diff
FROM s LEFT JOIN m ON s.id = m.id AND m.rn = 1
