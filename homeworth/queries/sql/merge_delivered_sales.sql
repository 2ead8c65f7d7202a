WITH $cells,
$deliveries,
winners AS (FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT id, if(id IN (SELECT id FROM homes_train), 'updated', 'inserted') AS change_kind, * EXCLUDE (id) FROM winners
UNION ALL
SELECT id, 'kept', NULL, NULL,
       list(x ORDER BY column_name) FILTER (column_name IN ($numeric_names)),
       list(value ORDER BY column_name) FILTER (column_name IN ($text_names)), y
FROM train_cells ANTI JOIN winners USING (id) GROUP BY id, y
