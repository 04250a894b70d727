WITH gaps AS (
    SELECT *, momento > lag(momento) OVER (PARTITION BY equipo ORDER BY momento) + INTERVAL 60 MINUTES AS after_pause
    FROM {{distinct_events}}
    WHERE tipo = 'PARADA_NO_PROGRAMADA'
)
SELECT equipo, min(momento) AS first_stop, max(momento) AS last_stop, count(*) AS stops
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY equipo ORDER BY momento) AS burst_no FROM gaps)
GROUP BY equipo, burst_no
HAVING count(*) >= 3
