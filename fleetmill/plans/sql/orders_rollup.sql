SELECT
    grouping(equipo, year, month)::INTEGER AS level, equipo, year, month, count(*) AS om_total,
    count(*) FILTER (clase = 'PMM1') AS om_pmm1, count(*) FILTER (clase = 'PMM2') AS om_pmm2, avg(horas) AS mean_hours
FROM {{latest_orders}}
GROUP BY CUBE (equipo, year, month)
HAVING count(*) > 0
