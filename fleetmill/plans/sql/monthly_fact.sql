SELECT dense_rank() OVER (ORDER BY equipo) AS equipo_id, * FROM {{fill_measures}}
