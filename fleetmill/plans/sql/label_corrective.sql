SELECT equipo, periodo, om_pmm1, y_pmm1 FROM {{ml_table}}
