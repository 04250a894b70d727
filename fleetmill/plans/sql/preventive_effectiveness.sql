WITH latest AS {{latest_orders}}
SELECT
    service.orden, service.equipo, service.centro_trabajo, service.fin, failure.orden AS next_failure_orden,
    date_diff('second', service.fin, failure.inicio) / 3600 AS hours_to_failure,
    coalesce(hours_to_failure <= 720, false) AS failed_in_30_days
FROM (FROM latest WHERE clase = 'PMM2' AND equipo <> '' AND horas IS NOT NULL) service
LEFT JOIN (FROM latest WHERE falla) failure ON failure.equipo = service.equipo AND failure.inicio >= service.fin
QUALIFY row_number() OVER (PARTITION BY service.orden ORDER BY failure.inicio, failure.orden) = 1
