SELECT
    *,
    (om_pmm1 > 0)::INTEGER AS y_pmm1,
    coalesce(lag(toneladas_total) OVER history, 0)::DOUBLE AS toneladas_total_lag1,
    coalesce(lag(om_total) OVER history, 0)::DOUBLE AS om_total_lag1,
    coalesce(lag(om_pmm1) OVER history, 0)::DOUBLE AS om_pmm1_lag1,
    coalesce(lag(om_pmm2) OVER history, 0)::DOUBLE AS om_pmm2_lag1,
    coalesce(lag(dias_om_prom) OVER history, 0)::DOUBLE AS dias_om_prom_lag1
FROM {{clean_fact}}
WINDOW history AS (PARTITION BY equipo ORDER BY periodo)
ORDER BY equipo, periodo
