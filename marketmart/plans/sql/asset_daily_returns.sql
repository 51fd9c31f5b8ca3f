-- Day-over-day simple return of each ticker's average price between priced days.
WITH dim_tickers AS (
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
), stats AS (
    SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM ticker_price_change
), ftp0 AS (
    SELECT t.id AS symbol_id,
           CAST(year(s.d) * 10000 + month(s.d) * 100 + day(s.d) AS BIGINT) AS date_id,
           round((s.highPrice + s.lowPrice) / 2 * 100) / 100 + 0.0 AS price,
           round(s.priceChange * 100) / 100 + 0.0 AS price_change,
           round(s.priceChangePercent * 100) / 100 + 0.0 AS price_change_percent,
           round(s.weightedAvgPrice * 100) / 100 + 0.0 AS weighted_avg_price,
           round(s.prevClosePrice * 100) / 100 + 0.0 AS prev_close_price,
           round(s.lastPrice * 100) / 100 + 0.0 AS last_price,
           round(s.lastQty * 100) / 100 + 0.0 AS last_qty,
           round(s.bidPrice * 100) / 100 + 0.0 AS bid_price,
           round(s.bidQty * 100) / 100 + 0.0 AS bid_qty,
           round(s.askPrice * 100) / 100 + 0.0 AS ask_price,
           round(s.askQty * 100) / 100 + 0.0 AS ask_qty,
           round(s.openPrice * 100) / 100 + 0.0 AS open_price,
           round(s.highPrice * 100) / 100 + 0.0 AS high_price,
           round(s.lowPrice * 100) / 100 + 0.0 AS low_price,
           round(s.volume * 100) / 100 + 0.0 AS volume,
           s.firstId AS first_id, s.lastId AS last_id, s."count" AS "count",
           timezone('UTC', epoch_ms(s.openTime)) AS open_time,
           timezone('UTC', epoch_ms(s.closeTime)) AS close_time,
           TIMESTAMPTZ '2024-04-01 02:00:00+00' AS updated_timestamp
    FROM stats s JOIN dim_tickers t ON s.symbol = t.symbol
    WHERE s.d BETWEEN DATE '2014-01-01' AND DATE '2050-01-01'
), fact_ticker_prices AS (
    SELECT md5(concat_ws('-', symbol_id, CAST(date_id AS VARCHAR),
                   coalesce(CAST(CAST(round(price * 100000000) AS DECIMAL(38,0)) AS VARCHAR), '<null>'),
                   coalesce(CAST(epoch_us(open_time) AS VARCHAR), '<null>'))) AS id, *
    FROM ftp0
), bal AS (
    SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM account_snapshot
    WHERE free > 0 OR locked > 0
), holdings AS (
    SELECT t.id AS symbol_id, CAST(year(b.d) * 10000 + month(b.d) * 100 + day(b.d) AS BIGINT) AS date_id,
           sum(CAST(b.free AS DECIMAL(38,8)))::DOUBLE / count(b.free)
             + sum(CAST(b.locked AS DECIMAL(38,8)))::DOUBLE / count(b.locked) AS quantity
    FROM bal b JOIN dim_tickers t ON b.asset = t.symbol_short
    WHERE b.d BETWEEN DATE '2014-01-01' AND DATE '2050-01-01'
    GROUP BY 1, 2
), avg_prices AS (
    SELECT symbol_id, date_id,
           round(sum(CAST(price AS DECIMAL(38,8)))::DOUBLE / count(price) * 100) / 100 + 0.0 AS avg_price
    FROM fact_ticker_prices GROUP BY 1, 2
), positions AS (
    SELECT h.symbol_id, h.date_id, h.quantity, p.avg_price, p.avg_price * h.quantity AS usd_value
    FROM holdings h JOIN avg_prices p ON h.symbol_id = p.symbol_id AND h.date_id = p.date_id
), wallet AS (
    SELECT date_id, round(sum(CAST(usd_value AS DECIMAL(38,8)))::DOUBLE * 100) / 100 + 0.0 AS wallet_value
    FROM positions GROUP BY 1
), p AS (
    SELECT symbol_id, date_id, avg_price,
           lag(date_id) OVER (PARTITION BY symbol_id ORDER BY date_id) AS prev_date_id,
           lag(avg_price) OVER (PARTITION BY symbol_id ORDER BY date_id) AS prev_price
    FROM avg_prices WHERE avg_price IS NOT NULL
)
SELECT symbol_id, date_id, avg_price, prev_date_id,
       CAST(CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) - CAST(strptime(CAST(prev_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS INTEGER) AS gap_days,
       avg_price / nullif(prev_price, 0) - 1 AS simple_return
FROM p
