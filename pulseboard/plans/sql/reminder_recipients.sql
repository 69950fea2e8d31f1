-- Active participants with an e-mail in teams that have an active participant, except the demo team.
WITH chosen AS (SELECT DISTINCT team FROM participants WHERE active AND team IS NOT NULL AND team <> 'Demo-Team')
SELECT p.team, p.pseudonym, p.email FROM participants p
WHERE p.active AND p.email IS NOT NULL AND p.team IN (SELECT team FROM chosen)
