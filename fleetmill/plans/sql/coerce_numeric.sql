SELECT raw_text, {{number raw_text}} AS number, n_cells
FROM (
    SELECT raw_text, count(*) AS n_cells
    FROM (
        SELECT unnest([peso_neto, operacion, distancia]) AS raw_text FROM haulage_records
        UNION ALL SELECT costo FROM work_orders
    )
    WHERE raw_text IS NOT NULL
    GROUP BY raw_text
)
