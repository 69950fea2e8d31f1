-- Non-demo participants with status, ranked by team then pseudonym.
SELECT pseudonym, team, email, active, token IS NOT NULL AS has_token,
       CAST(row_number() OVER (ORDER BY team, pseudonym) AS INTEGER) AS position
FROM participants WHERE team IS DISTINCT FROM 'Demo-Team'
