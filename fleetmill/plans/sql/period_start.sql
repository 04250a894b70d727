SELECT
    year, month, CASE WHEN year BETWEEN 2000 AND 2100 THEN try(make_date(year, month, 1)) END AS periodo,
    count(*) AS fact_rows
FROM {{fill_measures}}
GROUP BY year, month
