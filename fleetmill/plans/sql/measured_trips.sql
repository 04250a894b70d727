SELECT trips.*, {{number operacion}} * hours.factor AS horas_operacion, {{number distancia}} * distances.factor AS km
FROM {{typed_trips}} trips
LEFT JOIN unit_factors hours ON hours.unidad = lower({{trimmed unidad_operacion}}) AND hours.unidad_base = 'h'
LEFT JOIN unit_factors distances
    ON distances.unidad = lower({{trimmed unidad_distancia}}) AND distances.unidad_base = 'km'
