SELECT * FROM {{real_months}} WHERE toneladas_total > 0 AND equipo <> ''
