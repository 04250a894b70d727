WITH texts AS (SELECT ano, count(*) AS n_rows FROM work_orders WHERE ano IS NOT NULL GROUP BY ano)
SELECT ano, written, {{repaired_year written}} AS year, n_rows
FROM (SELECT *, {{whole_number ano}} AS written FROM texts)
