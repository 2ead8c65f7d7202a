WITH $blends,
differences AS (
    SELECT holdout, unnest(['mean', 'a', 'max']) AS diff_mode,
           unnest([2 * gap / (abs(p_a) + abs(p_b) + 1e-9), gap / (abs(p_a) + 1e-9), gap / (greatest(abs(p_a), abs(p_b)) + 1e-9)]) AS rel
    FROM (SELECT *, abs(p_b - p_a) AS gap FROM estimates)
)
SELECT holdout, diff_mode, gate_pct, count(rel) AS n, count(*) FILTER (rel > gate_pct / 100) AS n_gated,
       n_gated / nullif(n, 0) AS gate_rate
FROM differences, (VALUES (35), (40), (60)) AS gates(gate_pct)
GROUP BY holdout, diff_mode, gate_pct
