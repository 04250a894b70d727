SELECT
    componente,
    date_diff('second', inicio, coalesce(lead(inicio) OVER history, max(inicio) OVER ())) AS seconds,
    lead(inicio) OVER history IS NOT NULL AS failed
FROM {{latest_orders}}
WHERE falla AND componente IS NOT NULL
WINDOW history AS (PARTITION BY equipo, componente ORDER BY inicio, orden)
