-- Distinct tracked and roster teams without NULL, empty or the demo team, with code-point rank.
WITH names AS (SELECT team FROM teams UNION SELECT team FROM participants)
SELECT team, CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS position
FROM names WHERE team IS NOT NULL AND team <> '' AND team <> 'Demo-Team'
