WITH spans AS (
    SELECT *, max(fin) OVER earlier AS reach
    FROM {{latest_orders}}
    WHERE equipo <> '' AND horas > 0
    WINDOW earlier AS (PARTITION BY equipo ORDER BY inicio, orden ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count(*) FILTER (inicio > reach) OVER (PARTITION BY equipo ORDER BY inicio, orden) AS episode FROM spans
)
SELECT
    equipo, min(inicio) AS down_from, max(fin) AS down_to, date_diff('second', min(inicio), max(fin)) / 3600 AS hours,
    count(*) AS n_orders, count(*) FILTER (falla) AS failures
FROM numbered
GROUP BY equipo, episode
