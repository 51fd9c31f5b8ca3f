-- Rows, distinct ids, repeated ids and conflicting ids per raw and landed table.
SELECT 'ticker_prices' AS table_name, (SELECT count(*) FROM ticker_prices) AS rows,
       (SELECT count(DISTINCT id) FROM ticker_prices) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM ticker_prices GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM ticker_prices) GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
UNION ALL
SELECT 'ticker_price_change' AS table_name, (SELECT count(*) FROM ticker_price_change) AS rows,
       (SELECT count(DISTINCT id) FROM ticker_price_change) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM ticker_price_change GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM ticker_price_change) GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
UNION ALL
SELECT 'account_snapshot' AS table_name, (SELECT count(*) FROM account_snapshot) AS rows,
       (SELECT count(DISTINCT id) FROM account_snapshot) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM account_snapshot GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM account_snapshot) GROUP BY id HAVING count(*) > 1)) AS conflicting_ids
UNION ALL
SELECT 'landed_responses' AS table_name, (SELECT count(*) FROM landed_responses) AS rows,
       (SELECT count(DISTINCT response_id) FROM landed_responses) AS distinct_ids,
       (SELECT count(*) FROM (SELECT response_id FROM landed_responses GROUP BY response_id HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM (SELECT response_id FROM (SELECT DISTINCT * FROM landed_responses) GROUP BY response_id HAVING count(*) > 1)) AS conflicting_ids
