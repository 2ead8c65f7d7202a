WITH $blends
SELECT holdout, model_name,
$metrics
FROM (SELECT holdout, y_true AS y, unnest(['a', 'b']) AS model_name, unnest([p_a, p_b]) AS p FROM estimates)
GROUP BY ALL
