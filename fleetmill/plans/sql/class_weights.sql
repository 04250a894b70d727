SELECT y_pmm1, n_rows, sum(n_rows) OVER () / (n_rows * count(*) OVER ()) AS weight, count(*) OVER () = 2 AS trainable
FROM (SELECT y_pmm1, count(*) AS n_rows FROM {{temporal_split}} WHERE split = 'train' GROUP BY y_pmm1)
