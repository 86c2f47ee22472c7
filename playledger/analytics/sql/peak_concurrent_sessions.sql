WITH running AS (
    SELECT *, sum(change) OVER (ORDER BY moment)::BIGINT AS games FROM (
        SELECT unnest([start_datetime, end_datetime]) AS moment, unnest([1, -1]) AS change
        FROM sessions WHERE duration_seconds > 0
    )
)
SELECT moment::DATE AS day, count(*) AS started, max(games) AS peak, first(moment ORDER BY games DESC, moment) AS peak_at
FROM running WHERE change = 1 GROUP BY ALL
