WITH newest AS (
    SELECT * REPLACE ({{plausible inicio}} AS inicio, {{plausible fin}} AS fin)
    FROM {{typed_orders}}
    QUALIFY row_number() OVER (PARTITION BY orden ORDER BY loaded_at DESC) = 1
)
SELECT
    orden, equipo, clase, year, month, inicio, fin,
    CASE WHEN fin >= inicio THEN date_diff('second', inicio, fin) / 3600 END AS horas,
    {{number newest.costo}} AS costo,
    {{standard_code tipo_averia}} AS tipo_averia,
    {{standard_code componente}} AS componente,
    {{standard_code centro_trabajo}} AS centro_trabajo,
    orden_superior,
    coalesce(clase = 'PMM1' AND inicio IS NOT NULL AND equipo <> '', false) AS falla
FROM newest
