WITH $blends
SELECT id, holdout, weight_b, rel_diff, gated, p_gated AS p_blend FROM blended
