SELECT
    equipo, year, month,
    coalesce(round(fsum(toneladas), 9), 0) AS toneladas_total, nullif(count(*) - count(orden), 0) AS dias_registros,
    count(orden) AS om_total, count(*) FILTER (clase = 'PMM1') AS om_pmm1, count(*) FILTER (clase = 'PMM2') AS om_pmm2,
    avg(dias_om) AS dias_om_prom
FROM (
    SELECT * FROM {{conform_haulage}}
    UNION ALL BY NAME
    (SELECT * FROM {{conform_orders}} QUALIFY row_number() OVER (PARTITION BY orden ORDER BY loaded_at DESC) = 1)
)
GROUP BY equipo, year, month
