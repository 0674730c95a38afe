-- Use of each grant by the members of its role in the 90 days before the run time.
WITH g AS (SELECT DISTINCT RoleName, Action, SchemaName, ObjectName FROM permission_grants WHERE Effect = 'GRANT'),
m AS (SELECT DISTINCT RoleName, lower(Username) AS login FROM role_members),
a AS (SELECT lower(Username) AS login, SchemaName, ObjectName, upper(Action) AS Action, Timestamp FROM access_audit
      WHERE Timestamp > TIMESTAMP '2026-04-01 12:00:00' AND Timestamp <= TIMESTAMP '2026-06-30 12:00:00')
SELECT g.RoleName, g.Action, g.SchemaName, g.ObjectName, count(DISTINCT m.login) AS members, count(DISTINCT a.login) AS active_members,
       count(a.login) AS events, max(a.Timestamp) AS last_used
FROM g LEFT JOIN m ON m.RoleName = g.RoleName
LEFT JOIN a ON a.login = m.login AND a.SchemaName = g.SchemaName AND (g.ObjectName IS NULL OR a.ObjectName = g.ObjectName)
           AND (a.Action = g.Action OR (g.Action = 'CONTROL' AND a.Action IS NOT NULL))
GROUP BY ALL
