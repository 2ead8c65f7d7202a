WITH $cells,
levels AS (
    SELECT column_name, level_name, count(*) AS n, n >= 8 OR level_name = 'Missing' AS kept
    FROM (SELECT column_name, coalesce(value, 'Missing') AS level_name FROM train_cells WHERE column_name IN ($nominal_names))
    GROUP BY column_name, level_name
)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level_name) AS ranking
FROM (FROM levels UNION ALL SELECT column_name, 'Missing', 0, true FROM levels GROUP BY column_name HAVING NOT bool_or(kept))
