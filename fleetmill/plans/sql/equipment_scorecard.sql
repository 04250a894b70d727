SELECT
    equipo, equipo_id, active_months, toneladas,
    coalesce(failures, 0) AS failures, mtbf_hours, mttr_hours, corrective_rate,
    coalesce(percent_up, 100) AS availability_pct, coalesce(cost, 0) AS total_cost,
    coalesce(cost, 0) / toneladas AS cost_per_tonne
FROM (
    SELECT equipo, equipo_id, count(*) AS active_months, fsum(toneladas_total) AS toneladas
    FROM {{clean_fact}}
    GROUP BY ALL
)
LEFT JOIN {{mtbf}} USING (equipo)
LEFT JOIN {{mttr}} USING (equipo)
LEFT JOIN {{corrective_rate}} USING (equipo)
LEFT JOIN (
    SELECT equipo, 100 * (1 - sum(downtime_hours) / sum(calendar_hours)) AS percent_up
    FROM {{availability}} GROUP BY equipo
) USING (equipo)
LEFT JOIN (SELECT equipo, fsum(costo) AS cost FROM {{latest_orders}} GROUP BY equipo) USING (equipo)
