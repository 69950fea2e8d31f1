-- One reminder per reachable active participant outside the demo team, with its check-in link.
SELECT 'reminder' AS kind, email AS recipient, team,
       'https://pulse.example/checkin?token=' || token AS link,
       'Your weekly pulse check' AS subject,
       'Hello ' || pseudonym || ', here is your personal link for this week''s check-in: '
         || 'https://pulse.example/checkin?token=' || token || '. It takes about 30 seconds.' AS body
FROM participants
WHERE active AND email IS NOT NULL AND token IS NOT NULL AND team IS DISTINCT FROM 'Demo-Team'
