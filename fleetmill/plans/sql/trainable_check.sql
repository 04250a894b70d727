SELECT count(*) AS train_rows, count(*) FILTER (y_pmm1 = 1) AS corrective_rows, count(DISTINCT y_pmm1) = 2 AS trainable
FROM {{temporal_split}}
WHERE split = 'train'
