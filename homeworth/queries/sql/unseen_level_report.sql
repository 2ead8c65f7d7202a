WITH $cells,
levels AS (
    SELECT column_name, coalesce(value, 'Missing') AS level_name,
           count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'test') AS n_test
    FROM cells WHERE column_name IN ('neighborhood', $nominal_names) GROUP BY ALL
)
SELECT *, if(n_train = 0, 'unseen', 'rare') AS reason, n_test / (SELECT count(*) FROM homes_test) AS test_share
FROM levels
QUALIFY n_test > 0 AND n_train < 8
    AND NOT (level_name = 'Missing' AND (n_train > 0 OR max(n_train) OVER (PARTITION BY column_name) < 8))
