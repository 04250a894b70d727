WITH used AS (
    SELECT centro_trabajo, inicio::DATE AS started, fin::DATE AS ended
    FROM {{latest_orders}}
    WHERE inicio IS NOT NULL AND (fin IS NULL OR fin >= inicio)
), calendar AS (
    SELECT centro_trabajo,
        unnest(generate_series(min(started), (SELECT max(started) FROM used), INTERVAL 1 DAY))::DATE AS day
    FROM used
    GROUP BY centro_trabajo
)
SELECT
    calendar.*, count(*) FILTER (started = day) AS opened, count(*) FILTER (ended = day) AS closed,
    count(*) FILTER (ended IS NULL OR ended > day) AS open_orders
FROM calendar JOIN used ON used.centro_trabajo IS NOT DISTINCT FROM calendar.centro_trabajo AND started <= day
GROUP BY ALL
