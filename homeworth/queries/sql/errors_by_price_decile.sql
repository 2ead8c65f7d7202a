WITH $blends,
prices AS (SELECT holdout, y_true AS y, p_a, p_b FROM usable),
$deciles
SELECT holdout, stratum, model_name, count(*) AS n, avg(y) AS mean_price, sqrt(avg(pow(p - y, 2))) AS rmse,
       avg(abs(p - y)) AS mae, avg(p - y) AS mean_error
FROM (
    SELECT holdout, y, CAST(len([edge FOR edge IN edges[2:] IF edge < y]) AS INT) AS stratum,
           unnest(['a', 'b']) AS model_name, unnest([p_a, p_b]) AS p
    FROM prices, deciles
)
GROUP BY ALL
