WITH cells AS (
    SELECT
        * EXCLUDE (equipo),
        equipo AS raw_code,
        {{truck_key work_orders.equipo}} AS truck,
        upper({{trimmed clase_de_orden}}) AS clase,
        {{moment fecha_inicio}} AS inicio,
        {{moment fecha_fin}} AS fin,
        {{period mes}} AS written,
        {{whole_number ano}} AS written_year
    FROM work_orders
)
SELECT
    *,
    truck AS equipo,
    {{repaired_year any_year}} AS year,
    coalesce(month(inicio), written[1])::INTEGER AS month,
    floor(date_diff('second', inicio, fin) / 86400.0)::DOUBLE AS dias_om
FROM (SELECT *, coalesce(year(inicio), written_year, written[2]) AS any_year FROM cells)
