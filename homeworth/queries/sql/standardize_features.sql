WITH $cells,
filled AS (
    SELECT id, column_name, coalesce(x, fill_value) AS x
    FROM train_numbers JOIN (SELECT column_name, median(x) AS fill_value FROM train_numbers GROUP BY ALL) USING (column_name)
),
scores AS (
    SELECT id, column_name, if(constant, 0, (x - mean) / deviation) AS z
    FROM filled JOIN (
        SELECT column_name, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) = max(x) AS constant FROM filled GROUP BY ALL
    ) USING (column_name)
)
PIVOT scores ON column_name IN ($numeric_columns) USING max(if(abs(z) < 1e-9, 0, z)) GROUP BY id
