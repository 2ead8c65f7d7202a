WITH $blends
SELECT grid.*, weight_b = w AS is_best FROM grid, best
