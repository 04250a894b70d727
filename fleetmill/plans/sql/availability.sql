WITH episodes AS {{downtime_episodes}}, months AS (
    SELECT equipo,
        unnest(range(date_trunc('month', min(down_from))::TIMESTAMP, max(down_to), INTERVAL 1 MONTH)) AS opens
    FROM episodes
    GROUP BY equipo
), totals AS (
    SELECT
        equipo, opens::DATE AS periodo, (24 * day(last_day(opens)))::DOUBLE AS calendar_hours,
        sum(greatest(
            0, date_diff('second', greatest(down_from, opens), least(down_to, opens + INTERVAL 1 MONTH))
        )) / 3600 AS downtime_hours
    FROM months JOIN episodes USING (equipo)
    GROUP BY equipo, opens
)
SELECT *, 100 * (1 - downtime_hours / calendar_hours) AS availability_pct FROM totals
