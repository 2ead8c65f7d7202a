WITH $cells,
$feed,
raw AS (FROM train_cells UNION ALL BY NAME SELECT 'feed' AS dataset, message_id AS id, column_name, x, value FROM feed_cells),
$preparation
SELECT messages.id, message_id, prepared.* EXCLUDE (dataset, id)
FROM prepared JOIN messages ON dataset = 'feed' AND prepared.id = message_id
WHERE messages.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY messages.id ORDER BY updated_at DESC NULLS LAST, message_id DESC) = 1
