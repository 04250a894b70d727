SELECT
    equipo, periodo, y_pmm1, split,
    {{scaled toneladas_total_lag1}} AS toneladas_total_lag1,
    {{scaled om_total_lag1}} AS om_total_lag1,
    {{scaled om_pmm1_lag1}} AS om_pmm1_lag1,
    {{scaled om_pmm2_lag1}} AS om_pmm2_lag1,
    {{scaled dias_om_prom_lag1}} AS dias_om_prom_lag1,
    {{scaled toneladas_total}} AS toneladas_total
FROM {{feature_matrix}} JOIN {{temporal_split}} USING (equipo, periodo, y_pmm1)
