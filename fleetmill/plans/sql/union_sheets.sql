WITH filled AS (
    SELECT file_name, sheet_no, sheet_name, row_no, column_name, cells[column_no] AS value
    FROM sheet_rows JOIN {{normalize_headers}} USING (file_name, sheet_no)
    WHERE row_no > 1 AND cells[column_no] <> ''
)
SELECT file_name, sheet_no, sheet_name, row_no, stacked_no, column_name, value
FROM (SELECT DISTINCT file_name, sheet_no, sheet_name, row_no FROM filled)
JOIN {{workbook_columns}} USING (file_name)
LEFT JOIN filled USING (file_name, sheet_no, sheet_name, row_no, column_name)
