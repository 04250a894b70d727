SELECT clase_de_orden, upper({{trimmed clase_de_orden}}) AS clase, count(*) AS n_rows
FROM work_orders
WHERE clase_de_orden IS NOT NULL
GROUP BY clase_de_orden
