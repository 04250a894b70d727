SELECT
    *,
    om_pmm1 / nullif(om_total, 0) AS corrective_rate,
    om_pmm1 * 1000 / toneladas AS pmm1_per_kt,
    sum(om_pmm1) OVER twelve_months / nullif(sum(om_total) OVER twelve_months, 0) AS corrective_rate_12m,
    sum(toneladas) OVER (PARTITION BY year(periodo) ORDER BY periodo) AS toneladas_ytd
FROM (
    SELECT
        periodo, count(*) AS n_equipment, fsum(toneladas_total) AS toneladas,
        sum(om_total)::BIGINT AS om_total, sum(om_pmm1)::BIGINT AS om_pmm1
    FROM {{clean_fact}}
    GROUP BY periodo
)
WINDOW twelve_months AS (ORDER BY periodo RANGE INTERVAL 11 MONTHS PRECEDING)
