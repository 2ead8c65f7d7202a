SELECT score_day, model_name, count(*) AS n_scores,
$metrics
FROM (
    SELECT CAST(scored_at AS DATE) AS score_day, model_name, CASE WHEN isfinite(estimate) THEN estimate END AS p,
           CASE WHEN isfinite(saleprice) THEN saleprice END AS y
    FROM (SELECT DISTINCT * FROM score_log) LEFT JOIN homes_train USING (id)
)
GROUP BY ALL
