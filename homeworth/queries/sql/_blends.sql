-- The estimates with missing values as null, both blends fitted on the calibration rows, and every row blended.
estimates AS (
    SELECT id, holdout, CASE WHEN isfinite(y_true) THEN y_true END AS y_true,
           CASE WHEN isfinite(p_a) THEN p_a END AS p_a, CASE WHEN isfinite(p_b) THEN p_b END AS p_b
    FROM base_estimates
),
usable AS (FROM estimates WHERE y_true + p_a + p_b IS NOT NULL),
calibration AS (FROM usable WHERE holdout = 'calibration'),
grid AS (
    SELECT CAST(step AS INT) AS grid_step, step / 100 AS weight_b, count(y_true) AS n,
           sqrt(avg(pow((1 - step / 100) * p_a + step / 100 * p_b - y_true, 2))) AS rmse
    FROM range(101) AS steps(step) LEFT JOIN calibration ON true GROUP BY step
),
best AS (SELECT coalesce(min(weight_b), 0.5) AS w FROM grid WHERE rmse <= (SELECT min(rmse) FROM grid) * (1 + 1e-12)),
ridge AS (
    SELECT n, (bb * ay - ab * yb) / (aa * bb - ab * ab) AS w_a, (aa * yb - ab * ay) / (aa * bb - ab * ab) AS w_b,
           mean_y - w_a * mean_a - w_b * mean_b AS bias
    FROM (
        SELECT count(*) AS n, avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b, regr_sxx(y, a) + 1 AS aa,
               regr_sxx(y, b) + 1 AS bb, regr_sxy(a, b) AS ab, regr_sxy(a, y) AS ay, regr_sxy(b, y) AS yb
        FROM (SELECT ln(greatest(y_true, 1e-9)) AS y, ln(greatest(p_a, 1e-9)) AS a, ln(greatest(p_b, 1e-9)) AS b FROM calibration)
    )
),
blended AS (
    SELECT estimates.*, w AS weight_b, 2 * abs(p_b - p_a) / (abs(p_a) + abs(p_b) + 1e-9) AS rel_diff,
           rel_diff > if(holdout = 'calibration', 4e-1, 6e-1) AS gated,
           (1 - w) * p_a + w * p_b AS p_linear, if(gated, p_a, p_linear) AS p_gated,
           if(rel_diff IS NULL, NULL, exp(bias + w_a * ln(greatest(p_a, 1e-9)) + w_b * ln(greatest(p_b, 1e-9)))) AS p_stacked
    FROM estimates, best, ridge
)
