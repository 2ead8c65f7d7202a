WITH $blends
SELECT id, holdout, y_true, p_a, p_b, p_stacked AS p_blend FROM blended
