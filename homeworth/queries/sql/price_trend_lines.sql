WITH $cells
SELECT column_name, CAST(point AS INT) AS point_no, n, slope, intercept, low + point * (high - low) / 99 AS x, intercept + slope * x AS y
FROM range(100) AS points(point), (
    SELECT column_name, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS low, max(x) AS high
    FROM train_numbers WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL HAVING low < high AND min(y) < max(y)
)
