WITH plays AS (
    SELECT DISTINCT user_id, day AS played FROM sessions WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT day, count(DISTINCT user_id) FILTER (played = day) AS daily_players,
    count(DISTINCT user_id) FILTER (played > day - 7) AS weekly_players, count(DISTINCT user_id) AS monthly_players,
    daily_players / monthly_players AS stickiness
FROM (SELECT DISTINCT played AS day FROM plays) JOIN plays ON played BETWEEN day - 29 AND day
GROUP BY day
