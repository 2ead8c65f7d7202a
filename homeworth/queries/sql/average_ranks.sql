WITH $cells,
ranks AS (
    SELECT id, column_name || '_rank' AS name,
           CASE WHEN x IS NOT NULL THEN
               rank() OVER (PARTITION BY column_name ORDER BY x NULLS LAST) + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2
           END AS place
    FROM (SELECT id, column_name, x FROM train_numbers UNION ALL SELECT id, 'price', saleprice FROM priced)
)
PIVOT ranks ON name IN (price_rank, grlivarea_rank, lotarea_rank, overallqual_rank) USING max(place) GROUP BY id
