WITH $cells,
filled AS (
    SELECT id, column_name, coalesce(x, fill_value) AS x
    FROM train_numbers JOIN (SELECT column_name, median(x) AS fill_value FROM train_numbers GROUP BY ALL) USING (column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN if(abs(corr(a.x, b.x)) < 1e-9, 0, corr(a.x, b.x)) END AS r
FROM filled AS a JOIN filled AS b ON a.id = b.id AND a.column_name < b.column_name
GROUP BY ALL
