WITH $cells,
$feed,
raw AS (FROM train_cells UNION ALL BY NAME SELECT 'feed' AS dataset, message_id AS id, column_name, x, value FROM feed_cells),
$preparation
SELECT message_id, messages.id, prepared.* EXCLUDE (dataset, id)
FROM prepared JOIN messages ON dataset = 'feed' AND prepared.id = message_id
