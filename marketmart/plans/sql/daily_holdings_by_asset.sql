-- Average daily holding per asset over distinct positive balance rows, with the number of rows counted.
WITH b AS (
    SELECT DISTINCT id, asset, free, locked, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM account_snapshot
    WHERE asset IS NOT NULL AND (free > 0 OR locked > 0)
)
SELECT asset, date,
       sum(CAST(free AS DECIMAL(38,8)))::DOUBLE / count(free)
         + sum(CAST(locked AS DECIMAL(38,8)))::DOUBLE / count(locked) AS quantity,
       count(*) AS polls
FROM b GROUP BY 1, 2
