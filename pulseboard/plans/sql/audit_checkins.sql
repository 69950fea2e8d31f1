-- Newest 100 responses per non-demo team with the pseudonym recovered by re-hashing the roster.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
h AS (
  SELECT team, sha256(trim(pseudonym, (SELECT c FROM ws)) || '|' || trim(team, (SELECT c FROM ws))) AS anon_token,
         min(pseudonym) AS pseudonym
  FROM participants GROUP BY 1, 2
),
n AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY team ORDER BY submitted_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank
    FROM responses WHERE team IS NOT NULL AND team <> 'Demo-Team'
  ) WHERE rank <= 100
)
SELECT n.team, n.rank, n.id, n.submitted_at, h.pseudonym, h.pseudonym IS NOT NULL AS known,
       n.mood, n.workload, n.communication
FROM n LEFT JOIN h ON h.team = n.team AND h.anon_token = n.anon_token
