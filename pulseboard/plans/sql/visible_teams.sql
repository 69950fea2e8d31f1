-- Teams each viewer may see: admins all tracked teams, active tokens own team and demo, others demo.
WITH act AS (SELECT token, team FROM participants WHERE active AND token IS NOT NULL),
s AS (
  SELECT v.viewer_id, t.team FROM viewers v, teams t WHERE v.is_admin
  UNION
  SELECT v.viewer_id, a.team FROM viewers v JOIN act a ON a.token = v.token WHERE NOT coalesce(v.is_admin, false)
  UNION
  SELECT v.viewer_id, 'Demo-Team' FROM viewers v WHERE NOT coalesce(v.is_admin, false)
)
SELECT DISTINCT viewer_id, team FROM s WHERE team IN (SELECT team FROM responses WHERE team IS NOT NULL)
