-- Teams after tracking untracked roster teams and filling NULL companies from name prefixes.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
added AS (
  SELECT DISTINCT p.team FROM participants p
  WHERE p.team IS NOT NULL AND p.team <> '' AND p.team NOT IN (SELECT team FROM teams)
),
t AS (
  SELECT team, company, created_at FROM teams
  UNION ALL SELECT team, NULL, NULL FROM added
)
SELECT team,
       CASE WHEN company IS NULL AND team <> 'Demo-Team' AND strpos(team, ' · ') > 0
            THEN trim(split_part(team, ' · ', 1), (SELECT c FROM ws)) ELSE company END AS company
FROM t
