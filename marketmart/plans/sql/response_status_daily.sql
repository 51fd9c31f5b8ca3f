-- Distinct poller responses per UTC day, endpoint and status.
WITH r AS (SELECT DISTINCT * FROM landed_responses)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS date, endpoint, status, count(*) AS responses,
       count(*) FILTER (WHERE schedule IS NULL OR schedule NOT IN ('every_30_min', '2_times_a_day')) AS bad_schedule,
       count(*) FILTER (WHERE body IS NULL) AS null_body
FROM r GROUP BY 1, 2, 3
