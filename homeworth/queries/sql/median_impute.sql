WITH $cells,
filled AS (
    SELECT dataset, id, y AS saleprice, column_name, coalesce(x, fill_value) AS x,
           CAST(count(fill_value) FILTER (cells.x IS NULL) OVER (PARTITION BY dataset, id) AS INT) AS n_filled
    FROM cells JOIN (SELECT column_name, median(x) AS fill_value FROM train_numbers GROUP BY ALL) USING (column_name)
)
SELECT dataset, id, $numeric_columns, saleprice, n_filled
FROM (PIVOT filled ON column_name IN ($numeric_columns) USING max(x) GROUP BY dataset, id, saleprice, n_filled)
