-- Daily holdings fact with the change from the previous held day of each ticker.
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
), q AS (
    SELECT *, lag(quantity) OVER (PARTITION BY symbol_id ORDER BY date_id) AS prev FROM holdings
)
SELECT md5(concat_ws('-', symbol_id, CAST(date_id AS VARCHAR),
           coalesce(CAST(CAST(round(quantity * 100000000) AS DECIMAL(38,0)) AS VARCHAR), '<null>'))) AS id,
       symbol_id, date_id, quantity,
       coalesce(round((quantity - prev) * 100) / 100 + 0.0, 0.0) AS quantity_change,
       coalesce(round((quantity - prev) / nullif(prev, 0) * 100 * 100) / 100 + 0.0, 0.0) AS percentage_change,
       TIMESTAMPTZ '2024-04-01 02:00:00+00' AS updated_timestamp
FROM q
