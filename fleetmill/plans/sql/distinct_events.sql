SELECT *
FROM (SELECT DISTINCT *, {{truck_key tractor}} AS equipo FROM machine_events)
WHERE equipo <> '' AND momento IS NOT NULL
