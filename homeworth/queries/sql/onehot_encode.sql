WITH $cells,
named AS (
    SELECT dataset, id, column_name, coalesce(value, 'Missing') AS value FROM cells WHERE column_name IN ($nominal_names)
),
counted AS (SELECT *, count(*) FILTER (dataset = 'train') OVER (PARTITION BY column_name, value) AS n FROM named),
decided AS (SELECT *, n >= 8 OR value = 'Missing' AND (n > 0 OR max(n) OVER (PARTITION BY column_name) < 8) AS kept FROM counted)
SELECT dataset, id, list_sort(list(column_name || '__' || if(kept, $token_of_value, 'OTHER'))) AS flags FROM decided GROUP BY ALL
