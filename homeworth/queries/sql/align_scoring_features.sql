WITH $feed
SELECT message_id, id, coalesce(COLUMNS([$numeric_names]), 0)
FROM (PIVOT feed_cells ON column_name IN ($numeric_columns) USING max(x) GROUP BY message_id, id)
