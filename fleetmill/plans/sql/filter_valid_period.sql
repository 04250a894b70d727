SELECT * EXCLUDE (equipo_id) FROM {{real_months}}
