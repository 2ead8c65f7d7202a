WITH $cells,
$feed,
known AS (SELECT column_name, value, true AS is_known FROM train_cells GROUP BY ALL HAVING count(*) >= 8)
SELECT CAST(coalesce(updated_at, received_at) AS DATE) AS event_day, column_name, count(*) AS n,
       count(*) - count(value) AS n_missing, count(value) - count(is_known) AS n_other, n_other / n AS other_share
FROM feed_cells JOIN messages USING (message_id) LEFT JOIN known USING (column_name, value)
WHERE column_name IN ('neighborhood', $nominal_names) AND column_name != 'mssubclass'
GROUP BY event_day, column_name
