SELECT
    modelo,
    CASE WHEN fecha_alta <= periodo
        THEN (strftime(periodo, '%Y%m%d')::INTEGER - strftime(fecha_alta, '%Y%m%d')::INTEGER) // 10000
    END AS age_years,
    count(DISTINCT equipo) AS n_equipment, count(*) AS truck_months, fsum(toneladas_total) AS toneladas,
    sum(om_pmm1)::BIGINT AS om_pmm1, sum(om_pmm1) * 1000 / fsum(toneladas_total) AS pmm1_per_kt,
    avg((om_pmm1 > 0)::INTEGER) AS failing_share
FROM {{clean_fact}} LEFT JOIN {{registered_trucks}} USING (equipo)
GROUP BY ALL
