WITH runs AS (
    SELECT orden, equipo, inicio, lag(inicio) OVER (PARTITION BY equipo ORDER BY inicio, orden) AS previous_inicio
    FROM {{latest_orders}}
    WHERE falla
    QUALIFY previous_inicio IS NOT NULL
)
SELECT
    runs.*, count(fecha) AS trips, coalesce(fsum(toneladas), 0) AS toneladas,
    coalesce(fsum(horas_operacion), 0) AS horas_operacion, coalesce(fsum(km), 0) AS km
FROM runs
LEFT JOIN {{measured_trips}} hauled ON hauled.equipo = runs.equipo AND fecha >= previous_inicio AND fecha < inicio
GROUP BY ALL
