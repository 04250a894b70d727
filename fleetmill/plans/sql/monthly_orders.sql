SELECT
    equipo, year, month, count(*) AS om_total,
    count(*) FILTER (clase = 'PMM1') AS om_pmm1, count(*) FILTER (clase = 'PMM2') AS om_pmm2,
    avg(dias_om) AS dias_om_prom
FROM {{conform_orders}}
GROUP BY ALL
