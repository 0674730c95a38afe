-- Users who may change data but were not seen in the 90 days before 2026-06-30 12:00.
WITH acts AS (SELECT unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'EXECUTE']) AS Action),
users AS (SELECT DISTINCT Username FROM role_members),
grid AS (SELECT u.Username, o.SchemaName, o.ObjectName, a.Action FROM users u, (SELECT DISTINCT SchemaName, ObjectName FROM db_objects) o, acts a),
cov AS (
  SELECT m.Username, o.SchemaName, o.ObjectName, a.Action,
         bool_or(g.Effect = 'GRANT') AS granted, bool_or(g.Effect = 'DENY') AS denied
  FROM role_members m JOIN permission_grants g ON g.RoleName = m.RoleName
  JOIN (SELECT DISTINCT SchemaName, ObjectName FROM db_objects) o ON g.SchemaName = o.SchemaName AND (g.ObjectName IS NULL OR g.ObjectName = o.ObjectName)
  JOIN acts a ON g.Action = a.Action OR g.Action = 'CONTROL'
  GROUP BY 1, 2, 3, 4
),
flags AS (
  SELECT grid.*, coalesce(cov.granted, false) AS granted, coalesce(cov.denied, false) AS denied
  FROM grid LEFT JOIN cov USING (Username, SchemaName, ObjectName, Action)
),
w AS (SELECT Username, count(DISTINCT (SchemaName, ObjectName)) AS write_objects FROM flags
      WHERE Action IN ('INSERT', 'UPDATE', 'DELETE') AND granted AND NOT denied GROUP BY 1),
s AS (SELECT lower(Username) AS login, max(Timestamp) FILTER (WHERE Timestamp <= TIMESTAMP '2026-06-30 12:00:00') AS last_seen
      FROM access_audit GROUP BY 1)
SELECT w.Username, w.write_objects, s.last_seen FROM w LEFT JOIN s ON lower(w.Username) = s.login
WHERE s.last_seen IS NULL OR s.last_seen <= TIMESTAMP '2026-04-01 12:00:00'
