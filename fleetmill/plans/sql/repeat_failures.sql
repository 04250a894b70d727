WITH gaps AS (
    SELECT
        orden, equipo, componente, inicio,
        lag(orden) OVER history AS previous_orden, lag(centro_trabajo) OVER history AS previous_centro,
        date_diff('second', lag(inicio) OVER history, inicio) / 3600 AS gap_hours
    FROM {{latest_orders}}
    WHERE falla AND componente IS NOT NULL
    WINDOW history AS (PARTITION BY equipo, componente ORDER BY inicio, orden)
), chains AS (
    SELECT *,
        count(*) FILTER (gap_hours > 720) OVER (PARTITION BY equipo, componente ORDER BY inicio, orden) AS chain_no
    FROM gaps
)
SELECT * EXCLUDE (chain_no),
    row_number() OVER (PARTITION BY equipo, componente, chain_no ORDER BY inicio, orden) AS streak
FROM chains
QUALIFY streak >= 2
