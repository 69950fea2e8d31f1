-- Distinct people with a valid period touching each week, and that week's answers, from the definition itself.
WITH span AS (SELECT date_trunc('week', min(submitted_at)) AS first, date_trunc('week', max(submitted_at)) AS last FROM responses),
weeks AS (SELECT unnest(generate_series(first, last, INTERVAL 7 DAY)) AS w FROM span),
active AS (
  SELECT h.team, w.w, count(DISTINCT h.pseudonym) AS active
  FROM roster_history h JOIN weeks w
    ON coalesce(h.activated_at < w.w + INTERVAL 7 DAY, true) AND coalesce(h.deactivated_at > w.w, true)
  WHERE coalesce(h.deactivated_at > h.activated_at, true)
  GROUP BY h.team, w.w
),
answers AS (SELECT team, date_trunc('week', submitted_at) AS w, count(mood) AS answers FROM responses GROUP BY ALL)
SELECT a.team, CAST(a.w AS DATE) AS week_start, a.active, coalesce(n.answers, 0) AS answers,
       least(coalesce(n.answers, 0) / a.active, 1.0) AS rate
FROM active a LEFT JOIN answers n ON n.team = a.team AND n.w = a.w
