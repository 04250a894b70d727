SELECT orden, loaded_at, equipo, clase, inicio, fin, year, month, dias_om FROM {{typed_orders}}
