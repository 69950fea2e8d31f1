-- Distinct non-empty roster teams missing from teams.
SELECT DISTINCT p.team FROM participants p
WHERE p.team IS NOT NULL AND p.team <> '' AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team = p.team)
