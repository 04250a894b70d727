WITH gaps AS (
    SELECT *, date_diff('second', lag(inicio) OVER (PARTITION BY equipo, falla ORDER BY inicio), inicio) / 3600 AS gap
    FROM {{latest_orders}}
    WHERE equipo <> ''
)
SELECT
    equipo, count(*) FILTER (falla) AS failures,
    min(inicio) FILTER (falla) AS first_failure, max(inicio) FILTER (falla) AS last_failure,
    avg(gap) FILTER (falla) AS mtbf_hours
FROM gaps
GROUP BY equipo
