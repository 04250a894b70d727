WITH texts AS (
    SELECT raw_text, count(*) AS n_cells
    FROM (
        SELECT fecha_de_movimiento AS raw_text FROM haulage_records
        UNION ALL SELECT fecha_inicio FROM work_orders
        UNION ALL SELECT fecha_fin FROM work_orders
    )
    WHERE raw_text IS NOT NULL
    GROUP BY raw_text
)
SELECT raw_text, dated AS parsed, year(dated)::INTEGER AS year, month(dated)::INTEGER AS month, n_cells
FROM (SELECT *, {{moment raw_text}} AS dated FROM texts)
