-- Final name of each renamed team following the latest link per old name; cycles flagged.
WITH RECURSIVE links AS (
  SELECT old_name, arg_max(new_name, (requested_at, id)) AS new_name
  FROM renames WHERE kind = 'team' AND new_name <> old_name GROUP BY old_name
), walk(start, pos, hops, seen) AS (
  SELECT old_name, new_name, 1, [old_name] FROM links
  UNION ALL
  SELECT w.start, l.new_name, w.hops + 1, list_append(w.seen, w.pos)
  FROM walk w JOIN links l ON l.old_name = w.pos
  WHERE NOT list_contains(w.seen, w.pos)
), ends AS (
  SELECT start, pos, hops, list_contains(seen, pos) AS looped,
         pos IN (SELECT old_name FROM links) AS moving,
         row_number() OVER (PARTITION BY start ORDER BY hops DESC) AS rn
  FROM walk
)
SELECT start AS old_name,
       CASE WHEN looped OR moving THEN NULL ELSE pos END AS final_name,
       CASE WHEN looped OR moving THEN NULL ELSE CAST(hops AS INTEGER) END AS hops,
       looped OR moving AS in_cycle
FROM ends WHERE rn = 1
