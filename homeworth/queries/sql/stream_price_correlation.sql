WITH $cells
SELECT column_name, count(x) AS n, if(varied, corr(x, y), NULL) AS r, if(varied, regr_slope(y, x), NULL) AS slope,
       if(varied, regr_intercept(y, x), NULL) AS intercept, if(varied, 'ok', 'insufficient data') AS status
FROM (
    SELECT *, min(x) OVER whole < max(x) OVER whole AND min(y) OVER whole < max(y) OVER whole AS varied
    FROM (SELECT column_name, if(y IS NULL, NULL, x) AS x, if(x IS NULL, NULL, y) AS y FROM train_numbers)
    WINDOW whole AS (PARTITION BY column_name)
)
GROUP BY column_name, varied
