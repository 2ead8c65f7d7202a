WITH $cells,
ranks AS (
    SELECT dataset, id, column_name, coalesce(code_rank, -1) AS code_rank
    FROM cells LEFT JOIN (SELECT column_name, code AS value, code_rank FROM code_book) USING (column_name, value)
)
PIVOT ranks ON column_name IN ($ordinal_columns) USING max(code_rank) GROUP BY dataset, id
