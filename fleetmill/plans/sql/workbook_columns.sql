SELECT file_name, column_name,
    row_number() OVER (PARTITION BY file_name ORDER BY min((sheet_no, column_no)))::INTEGER AS stacked_no
FROM {{normalize_headers}}
GROUP BY file_name, column_name
