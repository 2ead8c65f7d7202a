WITH $cells,
placed AS (
    SELECT dataset, id, coalesce(value, 'Missing') AS level_name, y, if(dataset = 'train', CAST((id % 5 + 5) % 5 AS INT), NULL) AS fold
    FROM cells WHERE column_name = 'neighborhood'
),
sums AS (SELECT level_name, fold, count(y) AS n, sum(y) AS total FROM placed WHERE y IS NOT NULL GROUP BY ALL),
overall AS (
    SELECT own.fold, sum(total) / sum(n) AS mean
    FROM (SELECT DISTINCT fold FROM placed) AS own JOIN sums ON sums.fold IS DISTINCT FROM own.fold GROUP BY ALL
)
SELECT dataset, id, placed.level_name, placed.fold, CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
       (coalesce(sum(total), 0) + 10 * max(mean)) / (coalesce(sum(n), 0) + 10) AS encoded
FROM placed
LEFT JOIN sums ON sums.level_name = placed.level_name AND sums.fold IS DISTINCT FROM placed.fold
LEFT JOIN overall ON overall.fold IS NOT DISTINCT FROM placed.fold
GROUP BY ALL
