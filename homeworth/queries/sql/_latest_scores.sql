-- Each house's latest finite estimate from both models.
latest_scores AS (
    SELECT id, count(*) AS n_scores,
           last(estimate ORDER BY scored_at, score_id) FILTER (model_name = 'a') AS p_a,
           last(estimate ORDER BY scored_at, score_id) FILTER (model_name = 'b') AS p_b
    FROM (SELECT DISTINCT * FROM score_log WHERE model_name IN ('a', 'b') AND isfinite(estimate)) GROUP BY id
)
