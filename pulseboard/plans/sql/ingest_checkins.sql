-- Accepted check-ins: valid, first per (anon_token, week) by (submitted_at, id), week not yet stored.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
s AS (SELECT DISTINCT * FROM submissions),
v AS (
  SELECT s.id, s.submitted_at, s.mood, s.workload, s.communication, p.team,
         sha256(trim(p.pseudonym, (SELECT c FROM ws)) || '|' || trim(p.team, (SELECT c FROM ws))) AS anon_token
  FROM s JOIN participants p ON p.token = s.token
  WHERE p.active AND s.mood BETWEEN 1 AND 5 AND s.communication BETWEEN 1 AND 5
    AND s.workload IN ('zu_wenig', 'passt', 'zu_viel')
),
stored AS (SELECT DISTINCT anon_token, CAST(date_trunc('week', submitted_at) AS DATE) AS wk FROM responses WHERE anon_token IS NOT NULL),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY anon_token, date_trunc('week', submitted_at) ORDER BY submitted_at, id) AS rn FROM v
)
SELECT f.id, f.submitted_at, f.anon_token, f.team, f.mood, f.workload, f.communication
FROM firsts f
WHERE f.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM stored x WHERE x.anon_token = f.anon_token AND x.wk = CAST(date_trunc('week', f.submitted_at) AS DATE))
