WITH $blends
SELECT * FROM ridge
