WITH $blends
SELECT holdout, blend_name,
$metrics
FROM (
    SELECT holdout, y_true AS y, unnest(['a', 'b', 'linear', 'gated', 'stacked']) AS blend_name,
           unnest([p_a, p_b, p_linear, p_gated, p_stacked]) AS p
    FROM blended SEMI JOIN usable USING (id)
)
WHERE p IS NOT NULL GROUP BY ALL
