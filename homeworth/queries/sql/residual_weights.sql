WITH $blends,
residuals AS (SELECT id, y_true - p_a AS residual FROM estimates WHERE residual IS NOT NULL)
SELECT id, residual, residual_scale, least(greatest(abs(residual) / residual_scale, 1e-1), 50) AS weight
FROM residuals, (SELECT median(abs(residual)) + 1e-6 AS residual_scale FROM residuals)
