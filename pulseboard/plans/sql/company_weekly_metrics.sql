-- Weekly means per company and, with company NULL, for the whole organisation.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
e AS (
  SELECT r.submitted_at, r.team,
         coalesce(t.company,
                  CASE WHEN strpos(r.team, ' · ') > 0
                       THEN trim(split_part(r.team, ' · ', 1), (SELECT c FROM ws)) END,
                  'Andere') AS company,
         r.mood, r.communication,
         CASE r.workload WHEN 'zu_wenig' THEN -1 WHEN 'passt' THEN 0 WHEN 'zu_viel' THEN 1 END AS wl
  FROM responses r JOIN teams t ON t.team = r.team
  WHERE r.submitted_at IS NOT NULL
)
SELECT company, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
       avg(mood) AS mood_avg, avg(communication) AS communication_avg, avg(wl) AS workload_avg,
       count(mood) AS responses, count(DISTINCT team) AS teams
FROM e GROUP BY 1, 2
UNION ALL
SELECT NULL, CAST(date_trunc('week', submitted_at) AS DATE),
       avg(mood), avg(communication), avg(wl), count(mood), count(DISTINCT team)
FROM e GROUP BY 2
