WITH $cells
SELECT column_name, coalesce(value, 'Missing') AS level_name, count(*) AS n, avg(y) AS mean_price,
       (sum(y) + 10 * (SELECT avg(saleprice) FROM priced)) / (count(*) + 10) AS smoothed_mean
FROM train_cells WHERE column_name IN ('neighborhood', $nominal_names) AND y IS NOT NULL
GROUP BY column_name, level_name
