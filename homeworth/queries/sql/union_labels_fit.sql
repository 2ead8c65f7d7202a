WITH $cells
SELECT if(column_name LIKE 'condition_', 'Cond_', 'Ext_') AS prefix, $token_of_value AS token,
       list_sort(list(DISTINCT value)) AS spellings, count(DISTINCT id) AS n_houses, count(*) - count(DISTINCT id) AS n_both
FROM train_cells WHERE column_name IN ('condition1', 'condition2', 'exterior1st', 'exterior2nd') AND value IS NOT NULL
GROUP BY ALL
