-- Distinct statistics rows breaking at least one consistency rule, rules in order.
WITH s AS (SELECT DISTINCT * FROM ticker_price_change), v AS (
    SELECT id, symbol, "timestamp", list_filter([
        CASE WHEN highPrice < lowPrice THEN 'high_below_low' END,
        CASE WHEN lowPrice IS NOT NULL AND highPrice IS NOT NULL AND (lastPrice < lowPrice OR lastPrice > highPrice) THEN 'last_outside_range' END,
        CASE WHEN lowPrice IS NOT NULL AND highPrice IS NOT NULL AND (openPrice < lowPrice OR openPrice > highPrice) THEN 'open_outside_range' END,
        CASE WHEN bidPrice > askPrice THEN 'bid_above_ask' END,
        CASE WHEN volume IS NOT NULL AND quoteVolume IS NOT NULL AND (volume < 0 OR quoteVolume < 0) THEN 'negative_volume' END,
        CASE WHEN closeTime - openTime <> 86400000 THEN 'bad_window' END,
        CASE WHEN ("count" > 0 AND "count" <> lastId - firstId + 1) OR ("count" = 0 AND firstId <> -1) THEN 'bad_count' END
    ], lambda x: x IS NOT NULL) AS violations FROM s
)
SELECT * FROM v WHERE len(violations) > 0
