-- Team KPI cards: latest week, deltas, workload label and severity, trend arrow and texts.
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
), kpi AS (
  SELECT c.team, c.week_start, c.mood_avg, c.communication_avg, c.workload_avg, c.responses,
         c.mood_avg - p.mood_avg AS mood_delta,
         c.communication_avg - p.communication_avg AS communication_delta,
         c.workload_avg - p.workload_avg AS workload_delta
  FROM ranked c LEFT JOIN ranked p ON p.team = c.team AND p.rn = 2
  WHERE c.rn = 1
)
SELECT *,
       CASE WHEN workload_avg IS NULL THEN NULL
            WHEN workload_avg <= -0.3 THEN 'Unterfordert'
            WHEN workload_avg >= 0.3 THEN 'Überlastet'
            ELSE 'Ausgewogen' END AS workload_label,
       CASE WHEN workload_avg IS NULL THEN NULL
            WHEN abs(workload_avg) < 0.3 THEN 'green'
            WHEN abs(workload_avg) < 0.6 THEN 'amber'
            ELSE 'red' END AS workload_severity,
       CASE WHEN mood_delta IS NULL THEN NULL
            WHEN mood_delta > 0.005 THEN 'up'
            WHEN mood_delta < -0.005 THEN 'down'
            ELSE 'flat' END AS mood_trend,
       CASE WHEN mood_avg IS NULL THEN NULL ELSE printf('%.1f', mood_avg) END AS mood_text,
       CASE WHEN communication_avg IS NULL THEN NULL ELSE printf('%.1f', communication_avg) END AS communication_text,
       CASE WHEN workload_avg IS NULL THEN NULL ELSE printf('%+.2f', workload_avg) END AS workload_text
FROM kpi
