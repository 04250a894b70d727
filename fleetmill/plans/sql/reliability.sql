SELECT equipo, horizon_hours, mtbf_hours, CASE WHEN chance < 1e-300 THEN 0 ELSE chance END AS reliability
FROM (
    SELECT *, exp(-horizon_hours / nullif(mtbf_hours, 0)) AS chance
    FROM (SELECT *, unnest([24, 168, 720]) AS horizon_hours FROM {{mtbf}})
)
