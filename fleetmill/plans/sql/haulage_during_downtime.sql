SELECT
    equipo, down_from, down_to,
    count(*) AS trips, count(DISTINCT fecha::DATE) AS trip_days, coalesce(fsum(toneladas), 0) AS toneladas
FROM {{downtime_episodes}} JOIN {{conform_haulage}} USING (equipo)
WHERE down_from <= fecha::DATE AND down_to >= fecha::DATE + 1
GROUP BY ALL
