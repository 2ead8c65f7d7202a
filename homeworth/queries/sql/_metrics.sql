-- The errors of the estimates p against the prices y, over the rows that have both.
count(p - y) AS n, sqrt(avg(pow(p - y, 2))) AS rmse, avg(abs(p - y)) AS mae,
CASE WHEN count(DISTINCT y) FILTER (p IS NOT NULL) = 1 THEN CAST(max(abs(p - y)) = 0 AS DOUBLE)
     ELSE 1 - sum(pow(p - y, 2)) / regr_syy(y, p) END AS r2
