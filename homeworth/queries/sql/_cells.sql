-- Every cell of both house tables, as text (value) and as a number (x), beside the house's price (y).
houses AS (
    SELECT * REPLACE (CASE WHEN isfinite(saleprice) THEN saleprice END AS saleprice)
    FROM (SELECT 'train' AS dataset, * FROM homes_train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM homes_test)
),
cells AS (
    SELECT dataset, id, y, column_name, $number_in_cell AS x,
           CASE WHEN cell NOT IN ($missing_tokens) AND (x IS NOT NULL OR column_name IN ($text_names)) THEN cell END AS value
    FROM (SELECT dataset, id, saleprice AS y, CAST(COLUMNS([$house_names]) AS VARCHAR) FROM houses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ($house_columns))
),
train_cells AS (SELECT * FROM cells WHERE dataset = 'train'),
train_numbers AS (SELECT * FROM train_cells WHERE column_name IN ($numeric_names)),
priced AS (SELECT id, saleprice FROM homes_train WHERE isfinite(saleprice))
