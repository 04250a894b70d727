-- Rounding removes the noise of adding doubles, so that weights which cancel out give exactly 0.
SELECT equipo, year, month, coalesce(round(fsum(toneladas), 9), 0) AS toneladas_total, count(*) AS dias_registros
FROM {{conform_haulage}}
GROUP BY ALL
