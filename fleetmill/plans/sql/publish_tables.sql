SELECT
    'fct_mes_equipo' AS table_name, count(*) AS n_rows, count(DISTINCT equipo) AS n_equipment,
    count(*) FILTER (om_total > 0) AS rows_with_orders, count(*) FILTER (toneladas_total > 0) AS rows_with_tonnage,
    coalesce(fsum(toneladas_total), 0) AS toneladas
FROM {{monthly_fact}}
UNION ALL
SELECT
    unnest(['fct_mes_equipo_clean', 'ml_equipo_mes', 'ml_equipo_mes_clean']), count(*), count(DISTINCT equipo),
    count(*) FILTER (om_total > 0), count(*) FILTER (toneladas_total > 0), coalesce(fsum(toneladas_total), 0)
FROM {{clean_fact}}
UNION ALL
SELECT 'dim_equipos', count(*), count(DISTINCT equipo), NULL, NULL, NULL FROM {{equipment_dimension}}
UNION ALL
SELECT 'mantenimiento_detalle', count(*), count(DISTINCT equipo), NULL, NULL, NULL FROM {{maintenance_detail}}
