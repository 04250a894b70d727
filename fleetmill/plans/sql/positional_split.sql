SELECT equipo, periodo, y_pmm1, row_index, CASE WHEN row_index < n * 8 // 10 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY equipo, periodo) - 1 AS row_index, count(*) OVER () AS n FROM {{ml_table}})
