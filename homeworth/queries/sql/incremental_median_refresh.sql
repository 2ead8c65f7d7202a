WITH $cells
SELECT through_year, column_name, count(x) AS n_present, median(x) AS median_value,
       row_number() OVER by_year = 1 OR median(x) IS DISTINCT FROM lag(median(x)) OVER by_year AS changed
FROM train_numbers
JOIN (SELECT id, yrsold FROM homes_train) USING (id)
JOIN (SELECT DISTINCT yrsold AS through_year FROM homes_train WHERE yrsold IS NOT NULL) ON yrsold IS NULL OR yrsold <= through_year
GROUP BY through_year, column_name
WINDOW by_year AS (PARTITION BY column_name ORDER BY through_year)
