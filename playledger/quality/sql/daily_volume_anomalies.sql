WITH counts AS (
    SELECT channel_group, day, count(*) AS n FROM sessions WHERE day IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT channel_group, unnest(generate_series(
        (SELECT min(day) + 28 FROM counts), (SELECT max(day) FROM counts), INTERVAL 1 DAY
    ))::DATE AS day
    FROM (SELECT DISTINCT channel_group FROM counts)
), baselines AS (
    SELECT c.channel_group, c.day, median(coalesce(n, 0)) AS baseline
    FROM (SELECT *, day - unnest([7, 14, 21, 28]) AS earlier FROM calendar) c
    LEFT JOIN counts ON counts.channel_group = c.channel_group AND counts.day = earlier
    GROUP BY ALL
)
SELECT channel_group, day, coalesce(n, 0) AS sessions, baseline,
    CASE WHEN sessions < baseline / 2 THEN 'drop' WHEN sessions > baseline * 2 THEN 'spike' ELSE 'normal' END AS verdict
FROM baselines LEFT JOIN counts USING (channel_group, day)
