SELECT channel_group,
    CASE
        WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'minute'
        WHEN delay < 3600 THEN 'hour' WHEN delay < 86400 THEN 'day' WHEN delay < 604800 THEN 'week' ELSE 'longer'
    END AS delay_band,
    count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY channel_group) AS share,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(coalesce(end_datetime, start_datetime))) / 1e6 AS delay FROM sessions)
GROUP BY channel_group, delay_band
