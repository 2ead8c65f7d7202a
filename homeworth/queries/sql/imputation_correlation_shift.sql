WITH $cells,
measures AS (FROM train_cells WHERE column_name IN ($measure_names)),
pairs AS (
    SELECT 'raw' AS part, column_name, x, y FROM measures
    UNION ALL
    SELECT 'filled', column_name, coalesce(x, fill_value), y
    FROM measures JOIN (SELECT column_name, median(x) AS fill_value FROM measures GROUP BY ALL) USING (column_name)
),
$spearman
SELECT column_name, raw.n AS n_raw, raw.r AS r_raw, filled.n AS n_filled, filled.r AS r_filled
FROM (FROM correlations WHERE part = 'raw') AS raw JOIN (FROM correlations WHERE part = 'filled') AS filled USING (column_name)
