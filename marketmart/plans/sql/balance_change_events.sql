-- Every change of an asset's total balance between consecutive distinct snapshots, ordered by time then id.
WITH b AS (
    SELECT DISTINCT id, asset, free, locked, "timestamp" FROM account_snapshot
    WHERE asset IS NOT NULL AND free IS NOT NULL AND locked IS NOT NULL
      AND "timestamp" >= TIMESTAMPTZ '2014-01-01 00:00:00+00'
), t AS (
    SELECT id, asset, "timestamp", free + locked AS total,
           lag(free + locked) OVER (PARTITION BY asset ORDER BY "timestamp", id) AS prev_total
    FROM b
)
SELECT id, asset, "timestamp", prev_total, total, total - prev_total AS delta
FROM t WHERE prev_total IS NOT NULL AND total <> prev_total
