SELECT
    year, row_number() OVER (PARTITION BY year ORDER BY om_pmm1 * 1000 / toneladas DESC, equipo)::INTEGER AS rank,
    equipo, active_months, toneladas, om_pmm1, om_pmm1 * 1000 / toneladas AS pmm1_per_kt
FROM (
    SELECT year, equipo, count(*) AS active_months, round(fsum(toneladas_total), 9) AS toneladas,
        sum(om_pmm1)::BIGINT AS om_pmm1
    FROM {{clean_fact}}
    GROUP BY ALL
)
WHERE active_months >= 6 AND om_pmm1 >= 1
QUALIFY rank <= 10
