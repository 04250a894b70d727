WITH notices AS (
    SELECT orden, {{plausible written}} AS reported, {{standard_code prioridad}} AS prioridad
    FROM (SELECT DISTINCT *, {{moment fecha_aviso}} AS written FROM failure_notices)
), waits AS (
    SELECT
        notices.*, latest.orden AS known,
        CASE WHEN inicio >= reported THEN date_diff('second', reported, inicio) / 3600 END AS wait
    FROM notices LEFT JOIN {{latest_orders}} latest ON latest.orden = notices.orden
)
SELECT
    date_trunc('month', reported)::DATE AS periodo, prioridad, count(*) AS notices,
    count(*) - count(orden) AS without_order, count(orden) - count(known) AS unknown_order,
    count(wait) AS answered, avg(wait) AS mean_hours, median(wait) AS median_hours
FROM waits
GROUP BY ALL
