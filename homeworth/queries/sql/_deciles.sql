-- The distinct decile edges of prices (y), as one sorted list.
deciles AS (
    SELECT list_sort(list(DISTINCT low.y + (k * (low.n - 1) % 10) / 10 * (coalesce(low.next_y, low.y) - low.y))) AS edges
    FROM range(11) AS steps(k)
    JOIN (
        SELECT y, lead(y) OVER (ORDER BY y) AS next_y, row_number() OVER (ORDER BY y) - 1 AS place, count(*) OVER () AS n FROM prices
    ) AS low ON low.place = k * (low.n - 1) // 10
)
