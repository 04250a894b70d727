WITH roles AS {{conform_columns}}, texts AS (
    SELECT
        file_name, kind, sheet_no, row_no,
        max(cell) FILTER (role = 'equipment') AS code,
        max(cell) FILTER (role = 'date') AS date_text,
        max(cell) FILTER (role = 'tonnage') AS tonnage,
        max(cell) FILTER (role = 'month') AS mes,
        max(cell) FILTER (role = 'year') AS ano,
        max(cell) FILTER (role = 'class') AS class_text,
        max(cell) FILTER (role = 'start') AS start_text,
        max(cell) FILTER (role = 'end') AS end_text,
        max(cell) FILTER (role = 'duration') AS duration,
        count(DISTINCT role) FILTER (role IN ('start', 'end') AND bound IS NOT NULL) = 2 AS has_span
    FROM (
        SELECT *, roles.column_name AS bound, CASE WHEN roles.column_name = stacked.column_name THEN value END AS cell
        FROM {{union_sheets}} stacked JOIN roles USING (file_name)
    )
    GROUP BY file_name, kind, sheet_no, row_no
), periods AS (
    SELECT *, {{moment date_text}} AS fecha, {{period mes}} AS written, {{whole_number ano}} AS written_year FROM texts
)
SELECT
    file_name, kind, sheet_no, row_no,
    {{truck_key code}} AS equipo,
    {{repaired_year any_year}} AS year,
    coalesce(month(fecha), written[1])::INTEGER AS month,
    {{number tonnage}} AS toneladas,
    upper({{trimmed class_text}}) AS clase,
    CASE
        WHEN has_span THEN floor(date_diff('second', {{moment start_text}}, {{moment end_text}}) / 86400)
        ELSE {{number duration}}
    END AS dias_om
FROM (SELECT *, coalesce(year(fecha), written_year, written[2]) AS any_year FROM periods)
