WITH $cells
SELECT id, saleprice, median_price, pow(greatest(saleprice / greatest(median_price, 1e-9), 1e-9), 1.5) AS weight
FROM priced, (SELECT median(saleprice) AS median_price FROM priced)
