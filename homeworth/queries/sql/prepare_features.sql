WITH $cells,
raw AS (FROM cells),
$preparation
SELECT prepared.*, saleprice FROM prepared JOIN houses USING (dataset, id)
