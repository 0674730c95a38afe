-- Users allowed, and users blocked only by a deny, per object and action.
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
)
SELECT SchemaName, ObjectName, Action, count(*) FILTER (WHERE granted AND NOT denied) AS users_allowed, count(*) FILTER (WHERE granted AND denied) AS users_denied FROM flags GROUP BY 1, 2, 3
