SELECT
    *,
    (row_number() OVER ranking)::INTEGER AS rank,
    failures / sum(failures) OVER workshop AS share,
    sum(failures) OVER ranking / sum(failures) OVER workshop AS cumulative_share,
    5 * (sum(failures) OVER ranking - failures) < 4 * sum(failures) OVER workshop AS vital
FROM (
    SELECT centro_trabajo, componente, count(*) AS failures, coalesce(sum(horas), 0) AS repair_hours
    FROM {{latest_orders}}
    WHERE falla
    GROUP BY ALL
)
WINDOW workshop AS (PARTITION BY centro_trabajo), ranking AS (workshop ORDER BY failures DESC, componente NULLS LAST)
