-- Distinct respondents per team and week against the current active headcount.
WITH head AS (SELECT team, count(*) AS active FROM participants WHERE active GROUP BY team),
w AS (
  SELECT team, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start,
         count(DISTINCT anon_token) AS respondents
  FROM responses
  WHERE team IS NOT NULL AND submitted_at IS NOT NULL AND anon_token IS NOT NULL
  GROUP BY 1, 2
)
SELECT w.team, w.week_start, w.respondents, coalesce(h.active, 0) AS active,
       CASE WHEN coalesce(h.active, 0) > 0 THEN w.respondents / h.active END AS rate
FROM w LEFT JOIN head h USING (team)
