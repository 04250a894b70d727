SELECT * FROM {{fill_measures}} WHERE toneladas_total > 0
