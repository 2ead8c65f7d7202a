WITH $latest_scores
SELECT id, p_a, p_b, 2 * abs(p_b - p_a) / (abs(p_a) + abs(p_b) + 1e-9) AS rel_diff, rel_diff > 35e-2 AS gated,
       if(gated, p_a, p_a / 2 + p_b / 2) AS p_blend
FROM latest_scores WHERE p_a IS NOT NULL AND p_b IS NOT NULL
