WITH prices AS (SELECT id, saleprice AS y FROM homes_train WHERE isfinite(saleprice)),
$deciles,
binned AS (SELECT id, y, edges, CAST(len([edge FOR edge IN edges[2:] IF edge < y]) AS INT) AS bin FROM prices, deciles),
checked AS (SELECT *, CASE WHEN (SELECT count(DISTINCT bin) FROM binned) > 1 THEN bin END AS stratum FROM binned)
SELECT id, y AS saleprice, stratum, edges[stratum + 1] AS lower_edge, edges[stratum + 2] AS upper_edge,
       nullif(count(stratum) OVER (PARTITION BY stratum), 0) AS stratum_size
FROM checked
