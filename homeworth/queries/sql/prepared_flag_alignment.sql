WITH $cells,
raw AS (FROM cells),
$preparation
SELECT flag, source_name, count(*) FILTER (dataset = 'train') AS n_train, count(*) FILTER (dataset = 'test') AS n_test,
       CASE WHEN n_test = 0 THEN 'train' WHEN n_train = 0 THEN 'test' END AS only_in
FROM raised GROUP BY flag, source_name
