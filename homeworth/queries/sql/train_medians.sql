WITH $cells
SELECT column_name, count(x) AS n_present, count(*) - count(x) AS n_missing, median(x) AS median_value
FROM train_numbers GROUP BY ALL
