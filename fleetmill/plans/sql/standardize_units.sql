SELECT tiquete, equipo, fecha, horas_operacion, km FROM {{measured_trips}}
