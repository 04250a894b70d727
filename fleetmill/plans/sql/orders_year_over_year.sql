WITH yearly AS (
    SELECT
        equipo, year, count(*) FILTER (clase = 'PMM1') AS om_pmm1, count(*) FILTER (clase = 'PMM2') AS om_pmm2,
        count(*) FILTER (clase IS NULL OR clase NOT IN ('PMM1', 'PMM2')) AS om_other, count(*) AS om_total
    FROM {{latest_orders}}
    WHERE equipo <> '' AND year BETWEEN 2000 AND 2100
    GROUP BY ALL
)
SELECT
    yearly.*, earlier.om_total AS prev_total, earlier.om_pmm1 AS prev_pmm1,
    (yearly.om_pmm1 - earlier.om_pmm1) / nullif(earlier.om_pmm1, 0) AS pmm1_change
FROM yearly LEFT JOIN yearly earlier ON earlier.equipo = yearly.equipo AND earlier.year = yearly.year - 1
