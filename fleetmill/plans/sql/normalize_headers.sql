WITH RECURSIVE header_cells AS (
    SELECT file_name, sheet_no, generate_subscripts(cells, 1)::INTEGER AS column_no, unnest(cells) AS raw_header
    FROM sheet_rows
    WHERE row_no = 1
), folded AS (
    SELECT *, strip_accents(coalesce(raw_header, '')) AS unaccented
    FROM header_cells
    QUALIFY column_no <= max(column_no) FILTER (raw_header <> '') OVER (PARTITION BY file_name, sheet_no)
), plain AS (
    SELECT *, coalesce(
        nullif(regexp_replace(
            regexp_replace(lower({{trimmed unaccented}}), '[\t-\r\x{85}\p{Z}]+', '_', 'g'), '[^a-z0-9_]', '', 'g'
        ), ''),
        'col_' || column_no
    ) AS wanted
    FROM folded
), named AS (
    SELECT file_name, sheet_no, column_no, raw_header, [wanted] AS taken FROM plain WHERE column_no = 1
    UNION ALL
    SELECT file_name, sheet_no, plain.column_no, plain.raw_header, list_append(taken, [
        candidate
        FOR candidate IN list_prepend(wanted, [wanted || '_' || suffix FOR suffix IN range(2, plain.column_no + 1)])
        IF NOT list_contains(taken, candidate)
    ][1])
    FROM named JOIN plain USING (file_name, sheet_no)
    WHERE plain.column_no = named.column_no + 1
)
SELECT file_name, sheet_no, column_no, raw_header, taken[-1] AS column_name FROM named
