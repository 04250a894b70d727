SELECT * FROM {{fill_measures}} WHERE equipo <> ''
