SELECT * EXCLUDE (equipo_id) FROM {{clean_fact}}
