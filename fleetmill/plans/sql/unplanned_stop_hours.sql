WITH states AS (
    SELECT *, date_diff('microsecond', momento, lead(momento) OVER history) / 3600e6 AS hours
    FROM {{distinct_events}}
    WHERE tipo IN ('PARADA_NO_PROGRAMADA', 'PARADA_PROGRAMADA', 'MARCHA')
    WINDOW history AS (PARTITION BY equipo ORDER BY momento, evento_id)
)
SELECT
    equipo, date_trunc('month', momento)::DATE AS periodo, count(*) AS stops, count(*) - count(hours) AS open_stops,
    coalesce(sum(hours), 0) AS stop_hours, max(hours) AS longest_hours
FROM states
WHERE tipo = 'PARADA_NO_PROGRAMADA'
GROUP BY ALL
