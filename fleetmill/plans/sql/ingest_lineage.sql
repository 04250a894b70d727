SELECT
    equipo, year, month, kind, file_name, sheet_no, sheet_name,
    count(*) AS n_rows, min(row_no) AS first_row, max(row_no) AS last_row
FROM {{conform_sheets}} JOIN sheet_rows USING (file_name, kind, sheet_no, row_no)
GROUP BY ALL
