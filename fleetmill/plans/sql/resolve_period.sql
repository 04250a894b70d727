SELECT orden, loaded_at, fecha_inicio, mes, ano, year, month FROM {{typed_orders}}
