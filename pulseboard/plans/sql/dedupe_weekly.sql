-- First response per (anon_token, Monday week) by (submitted_at, id); rows without token or time all kept.
SELECT id, submitted_at, anon_token, team, mood, workload, communication FROM (
  SELECT *, row_number() OVER (PARTITION BY anon_token, date_trunc('week', submitted_at)
                               ORDER BY submitted_at, id) AS rn
  FROM responses WHERE anon_token IS NOT NULL AND submitted_at IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT id, submitted_at, anon_token, team, mood, workload, communication
FROM responses WHERE anon_token IS NULL OR submitted_at IS NULL
