SELECT
    coalesce(u.equipo, o.equipo) AS equipo, coalesce(u.year, o.year) AS year, coalesce(u.month, o.month) AS month,
    toneladas_total, dias_registros, om_total, om_pmm1, om_pmm2, dias_om_prom
FROM {{monthly_usage}} u
FULL JOIN {{monthly_orders}} o
    ON u.equipo = o.equipo AND u.year IS NOT DISTINCT FROM o.year AND u.month IS NOT DISTINCT FROM o.month
