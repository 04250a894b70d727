SELECT
    equipo, count(horas) FILTER (falla) AS repairs,
    count(*) FILTER (falla AND fin IS NULL) AS open_failures,
    count(*) FILTER (falla AND fin < inicio) AS negative_spans,
    avg(horas) FILTER (falla) AS mttr_hours, max(horas) FILTER (falla) AS longest_hours
FROM {{latest_orders}}
WHERE equipo <> ''
GROUP BY equipo
