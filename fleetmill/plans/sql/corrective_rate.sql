SELECT *, om_pmm1 / om_total AS corrective_rate, sum(om_pmm1) OVER () / sum(om_total) OVER () AS fleet_rate
FROM (
    SELECT equipo, count(*) AS om_total, count(*) FILTER (clase = 'PMM1') AS om_pmm1
    FROM {{latest_orders}}
    WHERE equipo <> ''
    GROUP BY equipo
)
