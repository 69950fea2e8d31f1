-- Every known non-demo team with stored company, participant count and deletability.
WITH names AS (
  SELECT team FROM teams UNION SELECT team FROM participants
), known AS (
  SELECT team FROM names WHERE team IS NOT NULL AND team <> '' AND team <> 'Demo-Team'
), cnt AS (SELECT team, count(*) AS n FROM participants GROUP BY team)
SELECT k.team, t.company, coalesce(c.n, 0) AS participants, coalesce(c.n, 0) = 0 AS deletable
FROM known k LEFT JOIN teams t USING (team) LEFT JOIN cnt c USING (team)
