-- Daily balance of every asset to 2024-03-31, carrying the last observed value forward.
WITH b AS (
    SELECT DISTINCT id, asset, free, locked, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM account_snapshot WHERE asset IS NOT NULL
), obs AS (
    SELECT asset, d, sum(CAST(free AS DECIMAL(38,8)))::DOUBLE / count(free)
                     + sum(CAST(locked AS DECIMAL(38,8)))::DOUBLE / count(locked) AS q
    FROM b WHERE d BETWEEN DATE '2014-01-01' AND DATE '2050-01-01' AND d <= DATE '2024-03-31'
    GROUP BY 1, 2
), spine AS (
    SELECT asset, CAST(unnest(generate_series(min(d), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM obs GROUP BY asset
), j AS (
    SELECT s.asset, s.date, o.q, o.d IS NOT NULL AS observed,
           max(CASE WHEN o.d IS NOT NULL THEN s.date END)
               OVER (PARTITION BY s.asset ORDER BY s.date ROWS UNBOUNDED PRECEDING) AS last_obs
    FROM spine s LEFT JOIN obs o ON o.asset = s.asset AND o.d = s.date
)
SELECT j.asset, j.date, o.q AS quantity, NOT j.observed AS carried
FROM j JOIN obs o ON o.asset = j.asset AND o.d = j.last_obs
