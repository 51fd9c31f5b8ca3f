-- Price polls more than twice above or below their symbol's lower median price of the day.
WITH p AS (
    SELECT DISTINCT id, symbol, price, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM ticker_prices
    WHERE symbol IS NOT NULL AND price IS NOT NULL
), o AS (
    SELECT symbol, d, price, row_number() OVER (PARTITION BY symbol, d ORDER BY price) AS rn,
           count(*) OVER (PARTITION BY symbol, d) AS n FROM p
), m AS (SELECT symbol, d, price AS day_median FROM o WHERE rn = (n + 1) // 2)
SELECT p.id, p.symbol, p."timestamp", p.price, m.day_median, p.price / m.day_median AS ratio
FROM p JOIN m USING (symbol, d)
WHERE m.day_median > 0 AND (p.price > 2 * m.day_median OR p.price < m.day_median / 2)
