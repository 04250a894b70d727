WITH texts AS (SELECT mes, count(*) AS n_rows FROM work_orders WHERE mes IS NOT NULL GROUP BY mes)
SELECT mes, written[1] AS month, written[2] AS year, n_rows
FROM (SELECT *, {{period mes}} AS written FROM texts)
