WITH spells AS (SELECT componente, (seconds // 86400)::INTEGER AS lasted, failed FROM {{component_spells}}), steps AS (
    SELECT componente, days, count(*) AS at_risk, count(*) FILTER (failed AND lasted = days) AS failures
    FROM (SELECT DISTINCT componente, lasted AS days FROM spells WHERE failed) JOIN spells USING (componente)
    WHERE lasted >= days
    GROUP BY ALL
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY componente ORDER BY days) AS survival FROM steps
