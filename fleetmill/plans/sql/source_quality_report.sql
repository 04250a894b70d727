WITH typed AS (
    SELECT 'usage' AS source, origen_file, origen_hoja, loaded_at, equipo, year, month,
        toneladas IS NULL OR toneladas <= 0 AS wrong_measure
    FROM {{typed_trips}}
    UNION ALL
    SELECT 'orders', origen_file, origen_hoja, loaded_at, equipo, year, month, dias_om < 0 FROM {{typed_orders}}
), distinct_rows AS (
    SELECT 'usage' AS source, origen_file, origen_hoja, count(*) AS n
    FROM (SELECT DISTINCT * FROM haulage_records) GROUP BY ALL
    UNION ALL
    SELECT 'orders', origen_file, origen_hoja, count(*) FROM (SELECT DISTINCT * FROM work_orders) GROUP BY ALL
)
SELECT
    source, origen_file, origen_hoja, count(*) AS n_rows,
    count(*) FILTER (equipo = '') AS unnamed,
    count(*) FILTER (NOT is_valid) AS bad_period,
    count(*) FILTER (wrong_measure) AS bad_measure,
    count(*) FILTER (equipo = '' OR NOT is_valid OR wrong_measure) AS quarantined,
    count(*) FILTER (is_valid AND (year(loaded_at) - year) * 12 + month(loaded_at) - month >= 2) AS late,
    count(*) - n AS repeated
FROM (SELECT *, coalesce(year BETWEEN 2000 AND 2100 AND month BETWEEN 1 AND 12, false) AS is_valid FROM typed)
JOIN distinct_rows USING (source, origen_file, origen_hoja)
GROUP BY source, origen_file, origen_hoja, n
