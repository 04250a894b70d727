SELECT DISTINCT equipo FROM {{fill_measures}}
