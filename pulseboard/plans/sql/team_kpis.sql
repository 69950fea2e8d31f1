-- Latest observed week per team with deltas from the previous observed week.
WITH weekly AS (
  SELECT team,
         CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
         avg(mood) AS mood_avg,
         avg(communication) AS communication_avg,
         avg(CASE workload WHEN 'zu_wenig' THEN -1 WHEN 'passt' THEN 0 WHEN 'zu_viel' THEN 1 END) AS workload_avg,
         count(mood) AS responses
  FROM responses
  WHERE team IS NOT NULL AND submitted_at IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY week_start DESC) AS rn FROM weekly
)
SELECT c.team, c.week_start, p.week_start AS previous_week,
       c.mood_avg, c.communication_avg, c.workload_avg, c.responses,
       c.mood_avg - p.mood_avg AS mood_delta,
       c.communication_avg - p.communication_avg AS communication_delta,
       c.workload_avg - p.workload_avg AS workload_delta,
       CASE WHEN c.workload_avg IS NULL THEN NULL
            WHEN c.workload_avg <= -0.3 THEN 'Unterfordert'
            WHEN c.workload_avg >= 0.3 THEN 'Überlastet'
            ELSE 'Ausgewogen' END AS workload_label
FROM ranked c LEFT JOIN ranked p ON p.team = c.team AND p.rn = 2
WHERE c.rn = 1
