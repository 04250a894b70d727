SELECT
    equipo, momento::DATE AS day,
    count(*) FILTER (tipo = 'PARADA_NO_PROGRAMADA') AS unplanned,
    count(*) FILTER (tipo = 'PARADA_PROGRAMADA') AS planned,
    count(*) FILTER (received_at > momento + INTERVAL 24 HOURS) AS late
FROM {{distinct_events}}
WHERE tipo IN ('PARADA_NO_PROGRAMADA', 'PARADA_PROGRAMADA')
GROUP BY ALL
