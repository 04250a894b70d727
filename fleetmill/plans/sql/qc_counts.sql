SELECT count(*) FILTER (om_total > 0) AS rows_with_orders, count(*) FILTER (toneladas_total > 0) AS rows_with_tonnage
FROM {{clean_fact}}
