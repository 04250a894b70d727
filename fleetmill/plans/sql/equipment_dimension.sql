SELECT DISTINCT equipo, equipo_id FROM {{clean_fact}}
