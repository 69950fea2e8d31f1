-- Each distinct check-in's participant and token status.
WITH s AS (SELECT DISTINCT id, token FROM submissions)
SELECT s.id, p.pseudonym, p.team,
       CASE WHEN p.token IS NULL THEN 'unknown_token'
            WHEN NOT coalesce(p.active, false) THEN 'inactive' ELSE 'ok' END AS status
FROM s LEFT JOIN participants p ON p.token = s.token
