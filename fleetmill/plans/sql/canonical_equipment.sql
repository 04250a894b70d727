SELECT raw_code, {{truck_key raw_code}} AS equipo, n_rows
FROM (
    SELECT raw_code, count(*) AS n_rows
    FROM (SELECT tractor AS raw_code FROM haulage_records UNION ALL SELECT equipo FROM work_orders)
    GROUP BY raw_code
)
