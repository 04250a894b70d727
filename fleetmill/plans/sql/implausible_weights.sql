SELECT
    equipo, year, month, median_t, count(*) AS trips,
    count(*) FILTER (toneladas > 10 * median_t) AS implausible_trips,
    coalesce(round(fsum(toneladas) FILTER (toneladas > 10 * median_t), 9), 0) AS implausible_toneladas,
    coalesce(round(fsum(toneladas) FILTER ((toneladas > 10 * median_t) IS NOT TRUE), 9), 0) AS plausible_toneladas
FROM (
    SELECT *, median(toneladas) FILTER (toneladas > 0) OVER (PARTITION BY equipo) AS median_t
    FROM {{conform_haulage}} WHERE equipo <> ''
)
GROUP BY ALL
