WITH $cells,
counts AS (
    SELECT column_name, if(column_name = 'masvnrtype' AND coalesce(area, 0) = 0, 'None', value) AS top_value, count(*) AS top_count
    FROM train_cells JOIN (SELECT id, x AS area FROM train_cells WHERE column_name = 'masvnrarea') USING (id)
    WHERE column_name IN ('neighborhood', $ordinal_names, $nominal_names) AND column_name != 'mssubclass'
    GROUP BY ALL
)
SELECT *, top_count / (SELECT count(*) FROM homes_train) AS top_share,
       100 * top_count >= 98 * (SELECT count(*) FROM homes_train) AND column_name != 'street' AS dropped
FROM counts QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, top_value NULLS FIRST) = 1
