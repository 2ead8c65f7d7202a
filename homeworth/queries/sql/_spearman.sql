-- Spearman's r for each (part, column_name) of pairs (part, column_name, x, y), over its complete pairs.
ranked AS (
    SELECT part, column_name,
           rank() OVER (PARTITION BY part, column_name ORDER BY x) + (count(*) OVER (PARTITION BY part, column_name, x) - 1) / 2 AS x,
           rank() OVER (PARTITION BY part, column_name ORDER BY y) + (count(*) OVER (PARTITION BY part, column_name, y) - 1) / 2 AS y
    FROM pairs WHERE pairs.x IS NOT NULL AND pairs.y IS NOT NULL
),
correlations AS (
    SELECT part, column_name, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (SELECT DISTINCT part, column_name FROM pairs) LEFT JOIN ranked USING (part, column_name) GROUP BY ALL
)
