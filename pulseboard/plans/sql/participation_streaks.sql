-- Runs of consecutive answered Monday weeks per (anon_token, team) before 2025-01-13.
WITH w AS (
  SELECT DISTINCT anon_token, team, CAST(date_trunc('week', submitted_at) AS DATE) AS week_start
  FROM responses
  WHERE anon_token IS NOT NULL AND team IS NOT NULL AND submitted_at IS NOT NULL
    AND submitted_at < TIMESTAMP '2025-01-13 00:00:00'
), i AS (
  SELECT *, date_diff('day', DATE '2025-01-13', week_start) // 7
            - row_number() OVER (PARTITION BY anon_token, team ORDER BY week_start) AS island
  FROM w
), runs AS (
  SELECT anon_token, team, island, count(*) AS len, min(week_start) AS f, max(week_start) AS t
  FROM i GROUP BY 1, 2, 3
)
SELECT anon_token, team, sum(len) AS weeks_answered, min(f) AS first_week, max(t) AS last_week,
       max(len) AS longest_streak,
       coalesce(max(CASE WHEN t >= DATE '2025-01-06' THEN len END), 0) AS current_streak
FROM runs GROUP BY 1, 2
