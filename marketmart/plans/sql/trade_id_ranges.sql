-- Maximal runs of consecutive covered trade ids per symbol.
WITH s AS (
    SELECT DISTINCT id, symbol, firstId AS lo, lastId AS hi FROM ticker_price_change
    WHERE symbol IS NOT NULL AND firstId >= 0 AND lastId >= 0 AND lastId >= firstId
), o AS (
    SELECT *, max(hi) OVER (PARTITION BY symbol ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM s
), r AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR lo > reach + 1 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY symbol ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS run
    FROM o
)
SELECT symbol, min(lo) AS first_id, max(hi) AS last_id, max(hi) - min(lo) + 1 AS trades, count(*) AS windows
FROM r GROUP BY symbol, run
