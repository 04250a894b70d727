SELECT truck AS equipo, activo_id, modelo, fecha_alta, capacidad_t, count(*) OVER (PARTITION BY truck) AS master_rows
FROM (SELECT *, {{truck_key equipment_master.equipo}} AS truck FROM equipment_master)
WHERE truck <> ''
QUALIFY row_number() OVER (PARTITION BY truck ORDER BY activo_id DESC) = 1
