WITH fated AS (
    SELECT *, CASE
        WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2100 OR month IS NULL OR month NOT BETWEEN 1 AND 12
            THEN 'bad_period'
        WHEN toneladas_total <= 0 THEN 'no_tonnage'
        WHEN equipo = '' THEN 'no_name'
        ELSE 'kept'
    END AS fate
    FROM {{monthly_fact}}
)
SELECT
    fate, count(equipo) AS fact_rows, count(*) FILTER (om_total > 0) AS rows_with_orders,
    coalesce(sum(dias_registros), 0)::BIGINT AS haulage_rows, coalesce(sum(om_total), 0)::BIGINT AS order_rows,
    coalesce(sum(om_pmm1), 0)::BIGINT AS corrective_rows, coalesce(fsum(toneladas_total), 0) AS toneladas
FROM (SELECT unnest(['bad_period', 'no_tonnage', 'no_name', 'kept']) AS fate) LEFT JOIN fated USING (fate)
GROUP BY fate
