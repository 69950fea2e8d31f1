-- Each team-week's mood change since the team's previous week, split into people who answered in both weeks and the rest.
WITH answers AS (
  SELECT team, anon_token, CAST(date_trunc('week', submitted_at) AS DATE) AS week, arg_min(mood, (submitted_at, id)) AS mood
  FROM responses
  WHERE team IS NOT NULL AND submitted_at IS NOT NULL AND anon_token IS NOT NULL AND mood BETWEEN 1 AND 5
  GROUP BY ALL
),
weeks AS (SELECT team, week, count(*) AS n, avg(mood) AS mood FROM answers GROUP BY ALL),
steps AS (
  SELECT *, lag(week) OVER w AS before, lag(n) OVER w AS n_before, lag(mood) OVER w AS mood_before
  FROM weeks WINDOW w AS (PARTITION BY team ORDER BY week)
),
both_weeks AS (
  SELECT s.team, s.week, count(*) AS n, avg(a.mood - b.mood) AS change
  FROM steps s JOIN answers a ON a.team = s.team AND a.week = s.week
  JOIN answers b ON b.team = s.team AND b.week = s.before AND b.anon_token = a.anon_token
  GROUP BY ALL
)
SELECT s.team, s.week AS week_start, s.before AS previous_week, coalesce(b.n, 0) AS people_stayed,
       s.n - coalesce(b.n, 0) AS people_joined, s.n_before - coalesce(b.n, 0) AS people_left,
       s.mood - s.mood_before AS mood_delta, b.change AS same_people_delta, s.mood - s.mood_before - b.change AS mix_delta
FROM steps s LEFT JOIN both_weeks b ON b.team = s.team AND b.week = s.week
WHERE s.before IS NOT NULL
