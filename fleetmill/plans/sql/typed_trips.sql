SELECT *, year(fecha)::INTEGER AS year, month(fecha)::INTEGER AS month
FROM (
    SELECT *, {{truck_key tractor}} AS equipo, {{moment fecha_de_movimiento}} AS fecha,
        {{number peso_neto}} AS toneladas
    FROM haulage_records
)
