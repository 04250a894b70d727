WITH roles (kind, role, patterns) AS (VALUES
    ('usage', 'equipment', ['tractor', 'tractomula', 'equipo']),
    ('usage', 'date', ['fecha_de_movimiento', 'fecha_movimiento', 'fecha', 'periodo', 'dia']),
    ('usage', 'tonnage', ['peso_neto', 'tonelada', 'tn', 'tm', 'peso', 'produccion', 'carga']),
    ('orders', 'equipment', ['equipo', 'tractor', 'tractomula']),
    ('orders', 'date', ['fecha|_date$']),
    ('orders', 'month', ['^month$', 'mes']),
    ('orders', 'year', ['ano', 'anio', 'year']),
    ('orders', 'class', ['clase']),
    ('orders', 'start', ['fecha_inicio', 'inicio', 'fecha_creacion']),
    ('orders', 'end', ['fecha_fin', 'fin', 'fecha_cierre']),
    ('orders', 'duration', ['dias_om', 'dias', 'duracion', 'tiempo'])
)
SELECT
    file_name, kind, role,
    first(column_name ORDER BY priority, stacked_no) FILTER (regexp_matches(column_name, pattern)) AS column_name
FROM (SELECT DISTINCT file_name, kind FROM sheet_rows)
JOIN (SELECT kind, role, unnest(patterns) AS pattern, generate_subscripts(patterns, 1) AS priority FROM roles)
    USING (kind)
LEFT JOIN {{workbook_columns}} USING (file_name)
GROUP BY file_name, kind, role
