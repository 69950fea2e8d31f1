-- Team names in code-point order with the demo team last.
SELECT team, CAST(row_number() OVER (ORDER BY team IS NOT DISTINCT FROM 'Demo-Team', team) AS INTEGER) AS position
FROM teams
