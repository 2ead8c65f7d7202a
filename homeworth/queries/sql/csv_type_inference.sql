WITH $deliveries,
classified AS (
    SELECT *, cell IN ($missing_tokens) AS missing, $number_in_cell AS x
    FROM (SELECT file_id, unnest(names) AS column_name, unnest(cells) AS cell FROM data_lines WHERE cells IS NOT NULL)
)
SELECT file_id, column_name, CAST(place AS INT) AS column_pos, count(*) FILTER (missing) AS n_missing, count(x) AS n_number,
       count(cell) - n_missing - n_number AS n_text,
       CASE WHEN n_text > 0 THEN 'text' WHEN n_number = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer' ELSE 'float' END AS inferred_type
FROM (SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM files)
LEFT JOIN classified USING (file_id, column_name)
GROUP BY file_id, column_name, place
