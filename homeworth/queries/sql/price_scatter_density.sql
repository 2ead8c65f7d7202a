WITH $cells,
binned AS (
    SELECT column_name, y,
           least(floor(50 * (x - min(x) OVER whole) / (max(x) OVER whole - min(x) OVER whole)), 49) AS x_bin,
           least(floor(50 * (y - min(y) OVER whole) / (max(y) OVER whole - min(y) OVER whole)), 49) AS y_bin
    FROM train_numbers WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name)
    QUALIFY min(x) OVER whole < max(x) OVER whole AND min(y) OVER whole < max(y) OVER whole
)
SELECT column_name, CAST(x_bin AS INT) AS x_bin, CAST(y_bin AS INT) AS y_bin, count(*) AS n, avg(y) AS mean_price
FROM binned GROUP BY ALL
