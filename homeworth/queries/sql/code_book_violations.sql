WITH $cells
SELECT dataset, column_name, value AS raw_value, count(*) AS n, min(id) AS first_id
FROM cells ANTI JOIN (SELECT column_name, code AS value FROM code_book) USING (column_name, value)
WHERE column_name IN ('mssubclass', $text_names) AND value IS NOT NULL
GROUP BY ALL
