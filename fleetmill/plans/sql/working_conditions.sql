SELECT
    equipo, periodo, rain_share, unpaved_share,
    CASE WHEN date_diff('month', fecha_alta, periodo) >= 0
        THEN date_diff('month', fecha_alta, periodo)::INTEGER END AS age_months
FROM {{clean_fact}}
JOIN (
    SELECT
        equipo, year, month,
        count(*) FILTER ({{standard_code clima}} = 'LLUVIA') / count(*) AS rain_share,
        count(*) FILTER ({{standard_code tipo_ruta}} = 'DESTAPADA') / count(*) AS unpaved_share
    FROM {{typed_trips}}
    GROUP BY equipo, year, month
) USING (equipo, year, month)
LEFT JOIN {{registered_trucks}} USING (equipo)
