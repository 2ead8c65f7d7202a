WITH $deliveries
SELECT file_id, line_no, raw_line,
       CASE WHEN status != 'ok' THEN status WHEN cells IS NULL THEN 'malformed' ELSE 'bad id' END AS reason
FROM data_lines ANTI JOIN accepted USING (file_id, line_no)
