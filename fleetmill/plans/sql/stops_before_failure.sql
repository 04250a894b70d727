SELECT orden, failure.equipo, inicio, count(momento) AS stops, min(momento) AS first_stop, max(momento) AS last_stop
FROM (FROM {{latest_orders}} WHERE falla) failure
LEFT JOIN (FROM {{distinct_events}} WHERE tipo = 'PARADA_NO_PROGRAMADA') stop
    ON stop.equipo = failure.equipo AND momento >= inicio - INTERVAL 72 HOURS AND momento < inicio
GROUP BY ALL
