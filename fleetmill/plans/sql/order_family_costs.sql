WITH RECURSIVE latest AS MATERIALIZED {{latest_orders}}, descent AS (
    SELECT orden, orden AS root_orden, 0 AS depth, costo
    FROM latest
    WHERE orden_superior IS NULL OR orden_superior NOT IN (SELECT orden FROM latest)
    UNION ALL
    SELECT latest.orden, root_orden, depth + 1, latest.costo
    FROM descent JOIN latest ON latest.orden_superior = descent.orden
), families AS (
    SELECT
        orden, root_orden, depth, count(*) OVER (PARTITION BY root_orden) AS family_orders,
        coalesce(sum(costo) OVER (PARTITION BY root_orden), 0) AS family_cost
    FROM descent
)
SELECT * FROM (SELECT orden FROM latest) LEFT JOIN families USING (orden)
