WITH $cells,
pairs AS (
    SELECT part, column_name, x, y
    FROM train_cells JOIN (SELECT id, coalesce(value, 'Missing') AS part FROM train_cells WHERE column_name = 'neighborhood') USING (id)
    WHERE column_name IN ($measure_names) AND y IS NOT NULL
),
$spearman
SELECT part AS neighborhood, column_name, n, if(abs(r) < 1e-9, 0, r) AS r, if(r IS NULL, 'insufficient data', 'ok') AS status,
       CASE WHEN r IS NOT NULL THEN
           CAST(row_number() OVER (PARTITION BY part ORDER BY round(abs(r), 9) DESC NULLS LAST, column_name) AS INT)
       END AS ranking
FROM correlations
