WITH numbered AS (
    SELECT *, list_reduce(
        regexp_extract_all(raw_code, '[0-9]+'),
        lambda best, run: CASE WHEN length(run) > length(best) THEN run ELSE best END,
        ''
    ) AS truck_number
    FROM {{canonical_equipment}}
)
SELECT
    equipo, truck_number, sum(n_rows)::BIGINT AS n_rows, min(raw_code) AS example,
    count(*) OVER (PARTITION BY equipo) AS numbers_in_key, count(*) OVER (PARTITION BY truck_number) AS keys_of_number
FROM numbered
WHERE length(truck_number) >= 3
GROUP BY equipo, truck_number
QUALIFY numbers_in_key > 1 OR keys_of_number > 1
