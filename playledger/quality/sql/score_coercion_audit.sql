SELECT raw_score, score,
    CASE
        WHEN @text(raw_score) IS NULL THEN 'missing'
        WHEN score IS NULL THEN 'rejected'
        WHEN score::VARCHAR = raw_score THEN 'plain'
        ELSE 'converted'
    END AS outcome,
    count(*) AS sessions
FROM (SELECT raw.total_score AS raw_score, total_score AS score FROM sessions)
WHERE raw_score IS NOT NULL GROUP BY ALL
