-- Every cell of every distinct message, as text (value) and as a number (x).
messages AS (SELECT DISTINCT * FROM home_feed),
feed_cells AS (
    SELECT message_id, id, column_name, $number_in_cell AS x, CASE WHEN cell NOT IN ($missing_tokens) THEN cell END AS value
    FROM messages UNPIVOT INCLUDE NULLS (cell FOR column_name IN ($feed_columns))
)
