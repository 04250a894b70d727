-- The clean fact is stated a second time, over tables of the same names that lack the repeats.
WITH every_row AS {{fill_measures}}, kept AS (
    WITH haulage_records AS (
        FROM main.haulage_records
        QUALIFY row_number() OVER (
            PARTITION BY tiquete, tractor, fecha_de_movimiento, peso_neto, operacion, unidad_operacion, distancia,
                unidad_distancia, tipo_ruta, clima, observaciones
        ) = 1
    ), work_orders AS (
        FROM main.work_orders QUALIFY row_number() OVER (PARTITION BY orden ORDER BY loaded_at DESC) = 1
    )
    FROM {{clean_fact}}
)
SELECT
    kept.*,
    every_row.dias_registros - kept.dias_registros AS trips_removed,
    every_row.om_total - kept.om_total AS orders_removed
FROM kept JOIN every_row USING (equipo, year, month)
