-- Per login, the smallest role that allows every right used in the 90 days before the run time.
WITH acts AS (SELECT unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'EXECUTE']) AS Action),
cov AS (
  SELECT DISTINCT g.RoleName, g.Effect, o.SchemaName, o.ObjectName, a.Action
  FROM permission_grants g JOIN db_objects o ON g.SchemaName = o.SchemaName AND (g.ObjectName IS NULL OR g.ObjectName = o.ObjectName)
  JOIN acts a ON g.Action = a.Action OR g.Action = 'CONTROL'
),
roles AS (SELECT RoleName, SchemaName, ObjectName, Action FROM cov GROUP BY ALL HAVING bool_and(Effect = 'GRANT')),
sizes AS (SELECT RoleName, count(*) AS role_rights FROM roles GROUP BY 1),
held AS (SELECT Username, SchemaName, ObjectName, Action FROM role_members JOIN cov USING (RoleName) GROUP BY ALL HAVING bool_and(Effect = 'GRANT')),
used AS (SELECT * FROM held h WHERE EXISTS (
  SELECT 1 FROM access_audit a WHERE lower(a.Username) = lower(h.Username) AND a.SchemaName = h.SchemaName AND a.ObjectName = h.ObjectName
    AND upper(a.Action) = h.Action AND a.Timestamp > TIMESTAMP '2026-04-01 12:00:00' AND a.Timestamp <= TIMESTAMP '2026-06-30 12:00:00')),
n_held AS (SELECT Username, count(*) AS n FROM held GROUP BY 1), n_used AS (SELECT Username, count(*) AS n FROM used GROUP BY 1),
fits AS (SELECT u.Username, r.RoleName, count(*) AS n FROM used u JOIN roles r USING (SchemaName, ObjectName, Action) GROUP BY 1, 2),
best AS (
  SELECT Username, RoleName, role_rights, row_number() OVER (PARTITION BY Username ORDER BY role_rights, RoleName) AS rn
  FROM fits JOIN n_used USING (Username, n) JOIN sizes USING (RoleName)
)
SELECT m.Username, coalesce(n_held.n, 0) AS rights_held, coalesce(n_used.n, 0) AS rights_used, b.RoleName, b.role_rights
FROM (SELECT DISTINCT Username FROM role_members) m LEFT JOIN n_held USING (Username) LEFT JOIN n_used USING (Username)
LEFT JOIN best b ON b.Username = m.Username AND b.rn = 1
