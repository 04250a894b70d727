SELECT orden, loaded_at, fecha_inicio, fecha_fin, dias_om FROM {{typed_orders}}
