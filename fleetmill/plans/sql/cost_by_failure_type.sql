SELECT tipo_averia, count(*) AS failures, count(costo) AS costed, fsum(costo) AS total_cost, favg(costo) AS mean_cost
FROM {{latest_orders}}
WHERE falla
GROUP BY tipo_averia
