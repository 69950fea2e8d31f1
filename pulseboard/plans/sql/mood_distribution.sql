-- Per team and Monday week: answers per mood value 1 to 5 and all non-NULL moods.
SELECT team, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
       count(*) FILTER (WHERE mood = 1) AS mood_1,
       count(*) FILTER (WHERE mood = 2) AS mood_2,
       count(*) FILTER (WHERE mood = 3) AS mood_3,
       count(*) FILTER (WHERE mood = 4) AS mood_4,
       count(*) FILTER (WHERE mood = 5) AS mood_5,
       count(mood) AS answers
FROM responses
WHERE team IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY 1, 2
