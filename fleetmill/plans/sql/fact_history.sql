-- The fact is rebuilt for every time at which a truck-month could have changed, and equal neighbours are dropped.
WITH trips AS MATERIALIZED (
    SELECT equipo, year, month, loaded_at, fsum(toneladas) AS toneladas, count(*) AS trips
    FROM {{typed_trips}} GROUP BY ALL
), versions AS MATERIALIZED (
    SELECT *, lead(loaded_at) OVER (PARTITION BY orden ORDER BY loaded_at) AS replaced_at
    FROM (SELECT DISTINCT * FROM {{conform_orders}})
), records AS (
    FROM trips UNION ALL BY NAME FROM versions
), moments AS (
    SELECT equipo, year, month, loaded_at AS moment FROM records
    UNION SELECT equipo, year, month, replaced_at FROM versions WHERE replaced_at IS NOT NULL
), known AS (
    SELECT
        m.equipo, m.year, m.month, moment AS valid_from,
        coalesce(round(fsum(toneladas), 9), 0) AS toneladas_total, sum(trips)::BIGINT AS dias_registros,
        count(orden) AS om_total,
        count(*) FILTER (clase = 'PMM1') AS om_pmm1, count(*) FILTER (clase = 'PMM2') AS om_pmm2,
        avg(dias_om) AS dias_om_prom
    FROM moments m
    LEFT JOIN records r
        ON r.equipo = m.equipo AND r.year IS NOT DISTINCT FROM m.year AND r.month IS NOT DISTINCT FROM m.month
        AND loaded_at <= moment AND moment < coalesce(replaced_at, 'infinity')
    GROUP BY ALL
), changes AS (
    SELECT *, [dias_registros, om_total, om_pmm1, om_pmm2, dias_om_prom] AS state FROM known
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY equipo, year, month ORDER BY valid_from)
)
SELECT
    equipo, year, month, valid_from,
    lead(valid_from) OVER (PARTITION BY equipo, year, month ORDER BY valid_from) AS valid_to,
    toneladas_total, dias_registros, om_total, om_pmm1, om_pmm2, dias_om_prom
FROM changes
QUALIFY dias_registros IS NOT NULL OR om_total > 0
