-- Sorted choice lists of the admin pages with 1-based positions.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
l AS (
  SELECT DISTINCT 'teams_with_responses' AS list, team AS value FROM responses
  WHERE team IS NOT NULL AND team <> 'Demo-Team'
  UNION ALL
  SELECT DISTINCT 'teams_with_active', team FROM participants
  WHERE active AND team IS NOT NULL AND team <> 'Demo-Team'
  UNION ALL
  SELECT DISTINCT 'companies_in_data',
         coalesce(t.company,
                  CASE WHEN strpos(r.team, ' · ') > 0
                       THEN trim(split_part(r.team, ' · ', 1), (SELECT c FROM ws)) END,
                  'Andere')
  FROM responses r JOIN teams t ON t.team = r.team
)
SELECT list, value,
       CAST(row_number() OVER (PARTITION BY list ORDER BY value) AS INTEGER) AS position
FROM l
