WITH intervals AS (
    SELECT user_registration_id AS id, coalesce(start_date, '-infinity') AS since, coalesce(end_date, 'infinity') AS until
    FROM subscriptions WHERE user_registration_id IS NOT NULL AND since <= until
), openings AS (
    SELECT DISTINCT i.id, i.since FROM intervals i
    ANTI JOIN intervals other ON other.id = i.id AND other.since < i.since AND other.until >= i.since
)
SELECT id AS user_registration_id, span_no, nullif(min(since), '-infinity') AS span_start,
    nullif(max(until), 'infinity') AS span_end, count(*) AS subscriptions
FROM (
    SELECT *, (SELECT count(*) FROM openings o WHERE o.id = i.id AND o.since <= i.since)::INTEGER AS span_no
    FROM intervals i
) GROUP BY ALL
