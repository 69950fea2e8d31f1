-- Workload label and severity per team-week, raw and after the gauge's two-decimal rounding.
WITH weekly AS (
  SELECT team,
         CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
         avg(CASE workload WHEN 'zu_wenig' THEN -1 WHEN 'passt' THEN 0 WHEN 'zu_viel' THEN 1 END) AS workload_avg
  FROM responses
  WHERE team IS NOT NULL AND submitted_at IS NOT NULL
  GROUP BY 1, 2
), g AS (
  SELECT *, CAST(printf('%.2f', workload_avg) AS DOUBLE) AS gauge FROM weekly
)
SELECT team, week_start, workload_avg,
       CASE WHEN workload_avg IS NULL THEN NULL WHEN workload_avg <= -0.3 THEN 'Unterfordert'
            WHEN workload_avg >= 0.3 THEN 'Überlastet' ELSE 'Ausgewogen' END AS label,
       CASE WHEN workload_avg IS NULL THEN NULL WHEN abs(workload_avg) < 0.3 THEN 'green'
            WHEN abs(workload_avg) < 0.6 THEN 'amber' ELSE 'red' END AS severity,
       CASE WHEN gauge IS NULL THEN NULL WHEN gauge <= -0.3 THEN 'Unterfordert'
            WHEN gauge >= 0.3 THEN 'Überlastet' ELSE 'Ausgewogen' END AS gauge_label,
       CASE WHEN gauge IS NULL THEN NULL WHEN abs(gauge) < 0.3 THEN 'green'
            WHEN abs(gauge) < 0.6 THEN 'amber' ELSE 'red' END AS gauge_severity
FROM g
