SELECT
    orden,
    CASE WHEN equipo = '' THEN 0 ELSE dense_rank() OVER (ORDER BY nullif(equipo, '') NULLS LAST) END AS vehicle_id,
    CASE WHEN componente IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY componente NULLS LAST) END AS component_id,
    CASE WHEN centro_trabajo IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY centro_trabajo NULLS LAST) END
        AS centre_id,
    coalesce(strftime(inicio, '%Y%m%d')::BIGINT, 0) AS date_id,
    equipo, modelo, componente, centro_trabajo, inicio::DATE AS day, clase, falla, horas, costo
FROM {{latest_orders}} LEFT JOIN {{registered_trucks}} USING (equipo)
