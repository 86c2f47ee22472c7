WITH spans AS (
    SELECT DISTINCT user_id, epoch_us(start_datetime) AS since, epoch_us(end_datetime) AS until
    FROM sessions WHERE user_id IS NOT NULL AND duration_seconds > 0
), totals AS (
    SELECT user_id, count(*) AS intervals, count(*) FILTER (partners > 1) AS overlapping,
        sum(until - since) / 1e6 AS total_seconds
    FROM (
        SELECT a.*, count(*) AS partners FROM spans a
        JOIN spans b ON a.user_id = b.user_id AND a.since < b.until AND b.since < a.until GROUP BY ALL
    ) GROUP BY ALL
), stretches AS (
    SELECT user_id, sum(change) OVER history AS games, lead(moment) OVER history - moment AS length
    FROM (SELECT user_id, unnest([since, until]) AS moment, unnest([1, -1]) AS change FROM spans)
    WINDOW history AS (PARTITION BY user_id ORDER BY moment)
)
SELECT * FROM totals
JOIN (SELECT user_id, sum(length) / 1e6 AS covered_seconds FROM stretches WHERE games > 0 GROUP BY ALL) USING (user_id)
WHERE overlapping > 0
