-- Rename batch decided one row at a time in (requested_at, id) order against the tables before it;
-- a recursive walk carries the (kind, name) keys taken by accepted renames.
WITH RECURSIVE ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
known AS (
  SELECT 'team' AS kind, team AS name FROM (SELECT team FROM teams UNION SELECT team FROM participants)
  WHERE team IS NOT NULL AND team <> '' AND team <> 'Demo-Team'
  UNION SELECT 'company', company FROM companies
),
r AS (
  SELECT id, kind, old_name, new_name, requested_at, trim(new_name, (SELECT c FROM ws)) AS new FROM renames
),
checked AS (
  SELECT r.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = r.kind AND k.name = r.old_name) THEN 'unknown'
              WHEN new = '' THEN 'empty'
              WHEN new = old_name THEN 'unchanged'
              WHEN NOT regexp_full_match(new, '[a-zA-Z0-9äöüÄÖÜß\t\n\x0b\x0c\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\-·]{1,60}') THEN 'bad_name'
              WHEN kind = 'team' AND lower(new) = 'demo-team' THEN 'reserved'
              WHEN EXISTS (SELECT 1 FROM known k WHERE k.kind = r.kind AND k.name = r.new) THEN 'taken'
         END AS static,
         row_number() OVER (ORDER BY requested_at, id) AS rn
  FROM r
),
walk(rn, taken, id, reason) AS (
  SELECT 0, CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
  UNION ALL
  SELECT c.rn,
         CASE WHEN c.static IS NULL
                   AND NOT list_has_any(w.taken, [c.kind || '|' || c.old_name, c.kind || '|' || c.new])
              THEN list_concat(w.taken, [c.kind || '|' || c.old_name, c.kind || '|' || c.new])
              ELSE w.taken END,
         c.id,
         coalesce(c.static, CASE WHEN list_has_any(w.taken, [c.kind || '|' || c.old_name, c.kind || '|' || c.new])
                                 THEN 'conflict' END)
  FROM walk w JOIN checked c ON c.rn = w.rn + 1
)
SELECT c.id, c.kind, c.old_name, c.new_name, w.reason IS NULL AS accepted, w.reason
FROM walk w JOIN checked c ON c.id = w.id
WHERE w.rn > 0
