-- Display name per team in the 8-week organisation view: Sonstige below 3 answers.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
scope AS (
  SELECT r.id, r.submitted_at, r.team,
         coalesce(t.company,
                  CASE WHEN strpos(r.team, ' · ') > 0
                       THEN trim(split_part(r.team, ' · ', 1), (SELECT c FROM ws)) END,
                  'Andere') AS company,
         r.mood, r.workload, r.communication
  FROM responses r JOIN teams t ON t.team = r.team
  WHERE r.submitted_at >= TIMESTAMP '2024-11-18 00:00:00'
),
counts AS (
  SELECT team, count(mood) AS answers,
         CASE WHEN count(mood) < 3 THEN 'Sonstige' ELSE team END AS team_display
  FROM scope GROUP BY team
),
collapsed AS (
  SELECT s.*, c.team_display FROM scope s JOIN counts c USING (team)
)
SELECT team, answers, team_display FROM counts
