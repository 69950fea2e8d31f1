-- Per team: correlation of weekly workload score and weekly mood over weeks having both.
WITH weekly AS (
  SELECT team, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
         avg(mood) AS mood_avg,
         avg(CASE workload WHEN 'zu_wenig' THEN -1 WHEN 'passt' THEN 0 WHEN 'zu_viel' THEN 1 END) AS workload_avg
  FROM responses WHERE team IS NOT NULL AND submitted_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT team, count(*) AS weeks,
       CASE WHEN isnan(corr(workload_avg, mood_avg)) THEN NULL ELSE corr(workload_avg, mood_avg) END AS workload_mood_corr,
       avg(workload_avg) AS mean_workload, avg(mood_avg) AS mean_mood
FROM weekly WHERE mood_avg IS NOT NULL AND workload_avg IS NOT NULL
GROUP BY team
