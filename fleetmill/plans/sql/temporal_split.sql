WITH by_position AS {{positional_split}},
    periods AS (SELECT list(DISTINCT periodo ORDER BY periodo) AS known FROM by_position)
SELECT
    equipo, periodo, y_pmm1, cutoff,
    CASE WHEN cutoff IS NULL THEN split WHEN periodo < cutoff THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT *, (SELECT known[len(known) * 9 // 10 + 1] FROM periods WHERE len(known) >= 10) AS cutoff FROM by_position
)
