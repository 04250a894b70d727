SELECT tiquete, fecha_de_movimiento, year, month FROM {{typed_trips}}
