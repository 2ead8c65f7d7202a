WITH $deliveries
SELECT file_id, files.status,
       CASE WHEN files.names IS NOT NULL THEN
           list_sort([name FOR name IN ['id', 'saleprice', $house_names] IF NOT list_contains(files.names, name)])
       END AS absent_columns,
       list_sort([name FOR name IN files.names IF NOT list_contains(['id', 'saleprice', $house_names], name)]) AS extra_columns,
       count(line_no) AS n_data_lines,
       CASE WHEN files.names IS NOT NULL THEN count(line_no) FILTER (cells IS NULL) END AS n_malformed,
       CASE WHEN files.names IS NOT NULL THEN count(cells) FILTER (NOT has_id) END AS n_bad_id
FROM files LEFT JOIN data_lines USING (file_id)
GROUP BY file_id, files.status, files.names
