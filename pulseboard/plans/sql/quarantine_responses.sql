-- Stored responses that cannot count cleanly, with the first failing reason.
WITH firsts AS (
  SELECT id FROM (
    SELECT id, row_number() OVER (PARTITION BY anon_token, date_trunc('week', submitted_at) ORDER BY submitted_at, id) AS rn
    FROM responses WHERE anon_token IS NOT NULL AND submitted_at IS NOT NULL
  ) WHERE rn = 1
), r AS (
  SELECT id,
         CASE WHEN anon_token IS NULL THEN 'missing_token'
              WHEN submitted_at IS NULL THEN 'missing_time'
              WHEN team IS NULL OR team = '' THEN 'missing_team'
              WHEN mood IS NULL OR workload IS NULL OR communication IS NULL THEN 'missing_answer'
              WHEN mood NOT BETWEEN 1 AND 5 THEN 'mood_out_of_range'
              WHEN communication NOT BETWEEN 1 AND 5 THEN 'communication_out_of_range'
              WHEN workload NOT IN ('zu_wenig', 'passt', 'zu_viel') THEN 'unknown_workload'
              WHEN id NOT IN (SELECT id FROM firsts) THEN 'repeat_in_week' END AS reason
  FROM responses
)
SELECT id, reason FROM r WHERE reason IS NOT NULL
