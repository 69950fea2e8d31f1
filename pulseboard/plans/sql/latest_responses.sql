-- Newest 100 responses per non-demo team.
SELECT * FROM (
  SELECT team,
         CAST(row_number() OVER (PARTITION BY team ORDER BY submitted_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
         id, submitted_at, mood, workload, communication
  FROM responses WHERE team IS NOT NULL AND team <> 'Demo-Team'
) WHERE rank <= 100
