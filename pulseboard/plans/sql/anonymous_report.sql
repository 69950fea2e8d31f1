-- First valid answer per person and week; small teams of a company merge, with one more team if still too few.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
valid AS (
  SELECT r.*, CAST(date_trunc('week', r.submitted_at) AS DATE) AS week_start,
         coalesce(t.company, CASE WHEN strpos(r.team, ' · ') > 0 THEN trim(split_part(r.team, ' · ', 1), (SELECT c FROM ws)) END, 'Andere') AS company
  FROM responses r JOIN teams t ON t.team = r.team
  WHERE submitted_at IS NOT NULL AND anon_token IS NOT NULL AND mood BETWEEN 1 AND 5 AND communication BETWEEN 1 AND 5
    AND workload IN ('zu_wenig', 'passt', 'zu_viel')
),
people AS (
  SELECT *, CASE workload WHEN 'zu_wenig' THEN -1 WHEN 'passt' THEN 0 ELSE 1 END AS score
  FROM valid QUALIFY row_number() OVER (PARTITION BY anon_token, week_start ORDER BY submitted_at, id) = 1
),
sizes AS (SELECT company, week_start, team, count(*) AS n, n < 3 OR team = 'Sonstige' AS small FROM people GROUP BY company, week_start, team),
merged AS (SELECT company, week_start, sum(n) AS n FROM sizes WHERE small GROUP BY ALL),
extra AS (
  SELECT s.company, s.week_start, arg_min(s.team, {'n': s.n, 'team': s.team}) AS team
  FROM sizes s JOIN merged m USING (company, week_start) WHERE NOT s.small AND m.n < 3 GROUP BY ALL
),
shown AS (
  SELECT p.*, CASE WHEN s.small OR e.team IS NOT NULL THEN 'Sonstige' ELSE p.team END AS team_display
  FROM people p JOIN sizes s USING (company, week_start, team) LEFT JOIN extra e USING (company, week_start, team)
)
SELECT company, week_start, team_display, count(*) AS people, avg(mood) AS mood_avg, avg(communication) AS communication_avg, avg(score) AS workload_avg
FROM shown GROUP BY ALL HAVING count(*) >= 3
