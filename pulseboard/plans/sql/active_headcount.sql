-- Active participants per team.
SELECT team, count(*) AS active FROM participants WHERE active AND team IS NOT NULL GROUP BY team
