-- Per reminded team: latest reminder and whole 24-hour days until 2025-01-13.
WITH chosen AS (SELECT DISTINCT team FROM participants WHERE active AND team IS NOT NULL AND team <> 'Demo-Team'),
last AS (SELECT team, max(sent_at) AS last_sent FROM reminder_log WHERE team IS NOT NULL GROUP BY team)
SELECT c.team, l.last_sent,
       CAST(floor(date_diff('microsecond', l.last_sent, TIMESTAMP '2025-01-13 00:00:00') / 86400000000.0) AS BIGINT) AS days_since
FROM chosen c LEFT JOIN last l USING (team)
