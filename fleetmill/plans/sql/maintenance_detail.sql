SELECT equipo, year, month, clase, dias_om FROM {{conform_orders}} WHERE equipo IN (SELECT equipo FROM {{clean_fact}})
