WITH $feed
SELECT column_name, count(*) - count(value) AS n_missing, count(x) AS n_number, count(value) - count(x) AS n_other,
       min(x) AS min_number, max(x) AS max_number, count(DISTINCT value) AS n_distinct, n_number = 0 AS all_missing,
       n_number > 0.9 * count(*) AND n_distinct > 10 AS numeric_like
FROM feed_cells GROUP BY column_name
