SELECT
    equipo, periodo, y_pmm1,
    toneladas_total_lag1, om_total_lag1, om_pmm1_lag1, om_pmm2_lag1, dias_om_prom_lag1, toneladas_total
FROM {{ml_table}}
