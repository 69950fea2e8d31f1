-- Per reminder: distinct people answering in the 48 hours before and after it.
WITH sent AS (SELECT team, sent_at, max(sent_count) AS sent_count FROM reminder_log WHERE team IS NOT NULL GROUP BY 1, 2),
r AS (SELECT DISTINCT team, anon_token, submitted_at FROM responses
      WHERE team IS NOT NULL AND anon_token IS NOT NULL AND submitted_at IS NOT NULL),
head AS (SELECT team, count(*) AS active FROM participants WHERE active AND team IS NOT NULL GROUP BY team),
c AS (
  SELECT s.team, s.sent_at,
         count(DISTINCT CASE WHEN r.submitted_at >= s.sent_at - INTERVAL 48 HOURS AND r.submitted_at < s.sent_at THEN r.anon_token END) AS before,
         count(DISTINCT CASE WHEN r.submitted_at >= s.sent_at AND r.submitted_at < s.sent_at + INTERVAL 48 HOURS THEN r.anon_token END) AS after
  FROM sent s JOIN r ON r.team = s.team
       AND r.submitted_at >= s.sent_at - INTERVAL 48 HOURS AND r.submitted_at < s.sent_at + INTERVAL 48 HOURS
  GROUP BY 1, 2
)
SELECT s.team, s.sent_at, s.sent_count, coalesce(c.before, 0) AS before, coalesce(c.after, 0) AS after,
       coalesce(h.active, 0) AS active,
       CASE WHEN coalesce(h.active, 0) > 0 THEN (coalesce(c.after, 0) - coalesce(c.before, 0)) / h.active END AS lift
FROM sent s LEFT JOIN c USING (team, sent_at) LEFT JOIN head h USING (team)
