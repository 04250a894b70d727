SELECT orden, equipo, clase, inicio, fin, costo, first_loaded_at, loaded_at
FROM {{latest_orders}}
JOIN (SELECT orden, min(loaded_at) AS first_loaded_at, max(loaded_at) AS loaded_at FROM work_orders GROUP BY orden)
    USING (orden)
