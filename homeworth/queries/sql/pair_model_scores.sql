WITH $latest_scores
SELECT id, CASE WHEN isfinite(saleprice) THEN saleprice END AS y_true, p_a, p_b, n_scores
FROM latest_scores LEFT JOIN homes_train USING (id)
