SELECT
    equipo, last_service,
    count(*) FILTER (last_service IS NULL OR fecha >= last_service) AS trips,
    coalesce(fsum(toneladas) FILTER (last_service IS NULL OR fecha >= last_service), 0) AS toneladas
FROM {{conform_haulage}}
LEFT JOIN (SELECT equipo, max(inicio) AS last_service FROM {{latest_orders}} WHERE clase = 'PMM2' GROUP BY equipo)
    USING (equipo)
WHERE equipo <> '' AND year BETWEEN 2000 AND 2100
GROUP BY equipo, last_service
