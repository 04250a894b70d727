SELECT * EXCLUDE (y_pmm1, toneladas_total) FROM {{feature_matrix}}
