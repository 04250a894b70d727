SELECT
    equipo, row_number() OVER (ORDER BY min(loaded_at), equipo) AS equipo_id,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT equipo, loaded_at FROM {{typed_trips}} UNION ALL SELECT equipo, loaded_at FROM {{typed_orders}})
WHERE equipo <> ''
GROUP BY equipo
