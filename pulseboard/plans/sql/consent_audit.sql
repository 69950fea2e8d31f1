-- Each participant's earliest registered consent, and their answers before or without it.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
consents AS (
  SELECT lower(trim(email, c)) AS a, min(consented_at) AS consented_at FROM registrations, ws
  WHERE trim(email, c) <> '' GROUP BY ALL
),
people AS (
  SELECT p.rowid AS n, pseudonym, team, email, consented_at, sha256(trim(pseudonym, c) || '|' || trim(team, c)) AS token
  FROM (SELECT *, row_number() OVER () AS rowid FROM participants) p CROSS JOIN ws
  LEFT JOIN consents ON a = lower(trim(email, c))
  WHERE team <> 'Demo-Team'
)
SELECT pseudonym, p.team, email, consented_at, count(r.id) AS answers,
       count(r.id) FILTER (WHERE consented_at IS NULL OR submitted_at IS NULL OR submitted_at < consented_at) AS unproven
FROM people p LEFT JOIN responses r ON r.anon_token = p.token
GROUP BY p.n, pseudonym, p.team, email, consented_at
