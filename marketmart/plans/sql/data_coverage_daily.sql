-- Distinct rows per calendar day in each raw table, every day between the first and the last.
WITH c AS (
    SELECT 'p' AS t, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM (SELECT DISTINCT id, "timestamp" FROM ticker_prices)
    UNION ALL SELECT 's' AS t, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM (SELECT DISTINCT id, "timestamp" FROM ticker_price_change)
    UNION ALL SELECT 'b' AS t, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM (SELECT DISTINCT id, "timestamp" FROM account_snapshot)
), cc AS (
    SELECT * FROM c WHERE d BETWEEN DATE '2014-01-01' AND DATE '2050-01-01'
), days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date FROM cc
)
SELECT date, count(*) FILTER (WHERE t = 'p') AS price_rows, count(*) FILTER (WHERE t = 's') AS stats_rows,
       count(*) FILTER (WHERE t = 'b') AS balance_rows
FROM days LEFT JOIN cc ON cc.d = days.date GROUP BY date
