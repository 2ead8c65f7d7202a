WITH $cells,
raw AS (FROM train_cells),
$preparation
SELECT 'median' AS kind, column_name, '' AS item, fill_value FROM fitted_medians
UNION ALL SELECT 'label', prefix, token, NULL FROM fitted_labels
UNION ALL SELECT 'drop', column_name, '', NULL FROM fitted_drops
UNION ALL SELECT 'level', column_name, value, NULL FROM fitted_levels
