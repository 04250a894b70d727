SELECT tiquete, equipo, fecha, year, month, toneladas FROM {{typed_trips}}
