SELECT
    equipo, coalesce(sum(dias_registros), 0)::BIGINT AS haulage_rows, coalesce(sum(om_total), 0)::BIGINT AS order_rows,
    coalesce(max(master_rows), 0) AS master_rows, max(activo_id) AS activo_id,
    count(*) FILTER (is_valid AND dias_registros > 0 AND om_total > 0) AS months_both,
    count(*) FILTER (is_valid AND om_total = 0) AS months_haulage_only,
    count(*) FILTER (is_valid AND dias_registros IS NULL) AS months_orders_only
FROM (SELECT *, year BETWEEN 2000 AND 2100 AND month BETWEEN 1 AND 12 AS is_valid FROM {{monthly_fact}})
FULL JOIN {{registered_trucks}} USING (equipo)
WHERE equipo <> ''
GROUP BY equipo
