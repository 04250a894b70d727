SELECT * REPLACE (
    coalesce(toneladas_total, 0) AS toneladas_total,
    coalesce(om_total, 0) AS om_total, coalesce(om_pmm1, 0) AS om_pmm1, coalesce(om_pmm2, 0) AS om_pmm2
)
FROM {{join_usage_orders}}
