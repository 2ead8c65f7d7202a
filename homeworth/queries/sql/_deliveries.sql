-- The header of each delivered file, and its data lines with their cells, which are null if the line is malformed.
contents AS (
    SELECT file_id, line_no, raw_line,
           regexp_replace(if(line_no = 1, regexp_replace(raw_line, '^\x{FEFF}', ''), raw_line), '\r\z', '') AS content,
           CASE WHEN regexp_full_match(',' || content, '(,("([^"]|"")*"|[^",]*))+') THEN [
               if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(',' || content, ',("([^"]|"")*"|[^",]*)', 1)
           ] END AS cells
    FROM home_csv_lines
),
files AS (
    SELECT file_id, content AS header, CASE WHEN list_unique(cells) = len(cells) THEN cells END AS names,
           CASE WHEN names IS NULL THEN 'bad header'
                WHEN list_has_all(names, ['id', 'saleprice', 'yrsold', 'yearbuilt', 'yearremodadd', 'garageyrblt']) THEN 'ok'
                ELSE 'missing required' END AS status
    FROM (SELECT DISTINCT file_id FROM contents) LEFT JOIN (FROM contents WHERE line_no = 1) USING (file_id)
),
data_lines AS (
    SELECT file_id, line_no, raw_line, names, status, CASE WHEN len(cells) = len(names) THEN cells END AS cells,
           coalesce(regexp_full_match(cells[list_position(names, 'id')], '[0-9]{1,18}'), false) AS has_id
    FROM contents JOIN files USING (file_id) WHERE line_no != 1 AND content != '' AND content IS DISTINCT FROM header
),
accepted AS (
    SELECT file_id, line_no, try_cast(cells[list_position(names, 'id')] AS BIGINT) AS id,
           [numbers[list_position(names, name)] FOR name IN list_sort([$numeric_names])] AS numeric_cells,
           [texts[list_position(names, name)] FOR name IN list_sort([$text_names])] AS text_cells,
           numbers[list_position(names, 'saleprice')] AS saleprice
    FROM (
        SELECT *, [$number_in_cell FOR cell IN cells] AS numbers,
               [if(list_contains([$missing_tokens], cell), NULL, cell) FOR cell IN cells] AS texts
        FROM data_lines WHERE status = 'ok' AND cells IS NOT NULL AND has_id
    )
)
