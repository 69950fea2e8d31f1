-- Per team and Monday week: means of stored mood and communication, mean workload score, mood answers.
SELECT team,
       CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
       avg(mood) AS mood_avg,
       avg(communication) AS communication_avg,
       avg(CASE workload WHEN 'zu_wenig' THEN -1 WHEN 'passt' THEN 0 WHEN 'zu_viel' THEN 1 END) AS workload_avg,
       count(mood) AS responses
FROM responses
WHERE team IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY 1, 2
