-- Every company, its number of teams by stored company, and whether it may be deleted.
SELECT c.company, count(t.team) AS teams, count(t.team) = 0 AS deletable
FROM companies c LEFT JOIN teams t ON t.company = c.company
GROUP BY c.company
