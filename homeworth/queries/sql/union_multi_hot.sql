WITH $cells,
named AS (
    SELECT dataset, id, value, if(column_name LIKE 'condition_', 'Cond_', 'Ext_') || $token_of_value AS flag
    FROM cells WHERE column_name IN ('condition1', 'condition2', 'exterior1st', 'exterior2nd')
),
known AS (SELECT DISTINCT flag, true AS is_label FROM named WHERE dataset = 'train' AND value IS NOT NULL)
SELECT dataset, id, coalesce(list_sort(list(DISTINCT flag) FILTER (is_label)), []) AS flags
FROM named LEFT JOIN known USING (flag) GROUP BY ALL
