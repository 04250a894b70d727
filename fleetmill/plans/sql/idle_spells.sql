WITH gaps AS (
    SELECT equipo, lag(periodo) OVER (PARTITION BY equipo ORDER BY periodo) AS stopped, periodo AS resumed
    FROM {{clean_fact}}
    QUALIFY date_diff('month', stopped, resumed) > 1
)
SELECT
    gaps.equipo, (stopped + INTERVAL 1 MONTH)::DATE AS first_month, (resumed - INTERVAL 1 MONTH)::DATE AS last_month,
    (date_diff('month', stopped, resumed) - 1)::INTEGER AS n_months,
    coalesce(sum(dias_registros), 0)::BIGINT AS haulage_rows,
    coalesce(sum(om_total), 0)::BIGINT AS om_total, coalesce(sum(om_pmm1), 0)::BIGINT AS om_pmm1
FROM gaps LEFT JOIN {{real_months}} idle ON idle.equipo = gaps.equipo AND periodo > stopped AND periodo < resumed
GROUP BY gaps.equipo, stopped, resumed
