WITH scored AS (
    SELECT y_pmm1 AS actual, (om_pmm1_lag1 > 0)::INTEGER AS predicted, equipo
    FROM {{feature_matrix}} JOIN {{temporal_split}} USING (equipo, periodo, y_pmm1)
    WHERE split = 'test'
), seen AS (SELECT actual FROM scored UNION SELECT predicted FROM scored)
SELECT actual, predicted, count(equipo) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual, predicted) LEFT JOIN scored USING (actual, predicted)
WHERE actual IN (FROM seen) AND predicted IN (FROM seen)
GROUP BY actual, predicted
